"""Find and redact personal data with generated candidates and boosted trees, in DataFrame functions only.

Four strict formats (mail address, IP address, payment card, international phone number) are proven by their
form and always count.  A looser generator proposes every other run of seven digits or more: local phone
numbers, cards and ids written in unusual ways.  Boosted trees judge how much such a candidate looks and
reads like personal data, from its format and the text around it.  They learn from proven phone numbers and
cards rewritten in loose formats, and from numbers that are clearly something else, such as dates.  A threshold
calibrated on documents held out of training selects the ones to add.  The trees are plain column expressions, so texts are judged where
they are read, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")  # proven formats, in the order in which equal starts are listed
LIKELY = "number"  # a candidate that the trees select

# Possessive repeats and the looks behind keep long runs of digits or letters from being tried again from
# every position; they change no match.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9]){13,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
NUMBER = r"(?<![0-9])\(?[0-9](?:[\x20().-]{0,2}[0-9]){6,}+"
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

# Dates, ranges of years, decimals, grouped thousands and four numbers with dots that are no IP address.
PLAIN = (
    r"^(?:(?:19|20)[0-9]{2}([-. ]?)(?:0[1-9]|1[0-2])\1(?:0[1-9]|[12][0-9]|3[01])(?:[^0-9].*)?|[0-3]?[0-9][-. ][01]?[0-9][-. ](?:19|20)[0-9]{2}"
    r"|(?:19|20)[0-9]{2} ?- ?(?:19|20)[0-9]{2}|[0-9]{1,2}\.[0-9]{5,}|[0-9]{1,2}(?:[. ][0-9]{3}){2,}|[0-9]+(?:\.[0-9]{1,3}){3})$"
)
# The ways in which a proven value is rewritten: what it ends in, and how that is put.
LOOSE = {
    "phone": [("([0-9]{3})([0-9]{3})([0-9]{4})", form) for form in ("$1-$2-$3", "($1) $2-$3", "$1.$2.$3", "$1 $2 $3", "$1$2$3")] + [("([0-9]{3})([0-9]{4})", "$1-$2")],
    "card": [("([0-9]{4})([0-9]{4})([0-9]{4})([0-9]+)", form) for form in ("$1.$2.$3.$4", "$1  $2  $3  $4", "$1 - $2 - $3 - $4")],
}

CONTEXT = 24  # characters before a candidate that its features look at
SPAN = "struct<start:int,place:int,end:int,kind:string>"


def _matches(text: Column, pattern: str) -> Column:
    """Start, end and value of each match, in characters: lengths of the matches and of the gaps between them add up."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")

    def add(done: Column, match: Column) -> Column:
        start = done["at"] + F.length(match["gap"])
        end = start + F.length(match["value"])
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(F.struct(start.alias("start"), end.alias("end"), match["value"].alias("value")))).alias("spans"))

    pairs = F.zip_with(gaps, found, lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))
    placed = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda done: done["spans"])
    return F.when(F.size(found) > 0, placed).otherwise(none)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    """The check digit of payment cards: from the right, every second digit counts double, less 9 above 9."""
    turned = F.reverse(digits)

    def worth(i: Column) -> Column:
        digit = F.substring(turned, i, F.lit(1)).cast("int") * (2 - i % 2)
        return F.when(digit > 9, digit - 9).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda total, i: total + worth(i)) % 10 == 0


def _named(text: Column, possible: Column, pattern: str, passes: Callable[[Column], Column], kind: str) -> Column:
    """Matches that pass a check, as spans of one kind; texts that can't have any aren't searched."""
    place = KINDS.index(kind)
    found = F.filter(_matches(text, pattern), lambda match: passes(match["value"]))
    named = F.transform(found, lambda match: F.struct(match["start"].alias("start"), F.lit(place).alias("place"), match["end"].alias("end"), F.lit(kind).alias("kind")))
    return F.when(possible, named.cast(f"array<{SPAN}>")).otherwise(F.array().cast(f"array<{SPAN}>"))


def proven_spans(text: Column) -> Column:
    """Spans in one of the four strict formats, each kind without overlaps, sorted by start and kind."""
    spans = (
        _named(text, F.contains(text, F.lit("@")), EMAIL, lambda value: F.lit(True), "email"),
        _named(text, F.contains(text, F.lit(".")), IP, lambda value: value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"), "ip"),
        _named(text, F.lit(True), CARD, lambda value: (F.length(_digits(value)) <= 19) & _passes_luhn(_digits(value)), "card"),
        _named(text, F.contains(text, F.lit("+")), PHONE, lambda value: F.length(_digits(value)).between(10, 15), "phone"),
    )
    return F.array_sort(F.concat(*spans))


def _is_plain(value: Column, before: Column, after: Column) -> Column:
    """Whether a number is clearly not personal: a date or quantity, part of a name or address, or too long without being a card."""
    digits = _digits(value)
    no_card = (F.length(digits) > 19) | ((F.length(digits) > 13) & ~_passes_luhn(digits))
    return value.rlike(PLAIN) | before.rlike("[a-z_/=#]$") | after.rlike("[A-Za-z_]") | no_card


def _rewritten(digits: Column, kind: Column) -> Column:
    """A proven value in one of the loose formats of its kind, which its digits choose."""

    def loose(name: str) -> Column:
        forms = LOOSE[name]
        choice = F.pmod(F.xxhash64(digits), F.lit(len(forms)))
        start = "^" if name == "card" else "^.*"
        return F.element_at(F.array(*[F.regexp_replace(digits, f"{start}{groups}$", form) for groups, form in forms]), (choice + 1).cast("int"))

    return F.when(kind == "card", loose("card")).otherwise(loose("phone"))


def _candidates(text: Column) -> Column:
    """Looser candidates with the features the trees see.

    The features leave out what makes the strict formats strict (a plus sign, check digits), so that the
    trees judge likeness rather than repeat the rule.
    """
    before = lambda match: F.lower(F.substring(text, F.greatest(match["start"] - CONTEXT + 1, F.lit(1)), F.least(match["start"], F.lit(CONTEXT))))
    count = lambda value, members: (F.length(value) - F.length(F.translate(value, members, ""))).cast("double")

    def describe(match: Column) -> Column:
        value, near = match["value"], before(match)
        says = lambda words: near.rlike(rf"\b(?:{words})\b").cast("double")
        features = F.array(
            count(value, "0123456789"),
            F.length(value).cast("double"),
            count(value, " "),
            count(value, "-"),
            count(value, "."),
            count(value, "()"),
            F.length(F.regexp_extract(value, r"^\(?([0-9]+)", 1)).cast("double"),
            F.length(F.regexp_extract(value, r"([0-9]+)$", 1)).cast("double"),
            near.rlike(r"[a-z0-9_/=:#-]$").cast("double"),
            F.substring(text, match["end"] + 1, F.lit(1)).rlike("[A-Za-z0-9_]").cast("double"),
            says("phone|tel|telephone|call|mobile|fax|contact"),
            says("card|visa|mastercard|account|iban|pay"),
        )
        return F.struct(match["start"].alias("start"), match["end"].alias("end"), features.alias("features"), _is_plain(value, near, F.substring(text, match["end"] + 1, F.lit(1))).alias("plain"))

    return F.transform(_matches(text, NUMBER), describe)


def _touches(span: Column, others: Column) -> Column:
    return F.exists(others, lambda other: (other["start"] < span["end"]) & (span["start"] < other["end"]))


class BoostedTrees:
    """Trees learnt from proven data, as a column expression, with the score from which a candidate is selected."""

    def __init__(self, trees: list[tuple[float, object]], threshold: float):
        self.trees = trees
        self.threshold = threshold

    def margin(self, features: Column) -> Column:
        def walk(node) -> Column:
            if node.subtreeDepth() == 0:
                return F.lit(float(node.prediction()))
            split = node.split()
            return F.when(features[int(split.featureIndex())] <= float(split.threshold()), walk(node.leftChild())).otherwise(walk(node.rightChild()))

        return sum((weight * walk(root) for weight, root in self.trees), F.lit(0.0))

    def selects(self, features: Column) -> Column:
        return self.margin(features) >= self.threshold


def train_trees(docs: DataFrame, rounds: int = 8, depth: int = 4, precision: float = 0.98) -> BoostedTrees | None:
    """Learn from all documents how personal numbers look and read.

    Examples are proven phone numbers and cards, rewritten in loose formats where they stand; clearly plain
    numbers count against.  Candidates that may be either teach nothing.  One document in four is held out.
    Going down from the highest score there, the threshold is where fewer than ``precision`` of the numbers
    around a score are examples.  Returns None if there is nothing to learn from, or no score is that precise.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    text = F.col("text")
    rows = docs.select("text", place.alias("place")).where(text.rlike("[0-9].*[0-9]"))
    rows = rows.select("place", "text", proven_spans(text).alias("proven"))
    plain = rows.select("place", F.explode(F.filter(_candidates(text), lambda one: one["plain"] & ~_touches(one, F.col("proven")))).alias("candidate"), F.lit(0.0).alias("label"))
    span = F.col("span")
    spans = rows.select("place", "text", F.explode(F.filter("proven", lambda one: one["kind"].isin(list(LOOSE)))).alias("span"))
    before = F.substring(text, F.greatest(span["start"] - 2 * CONTEXT, F.lit(0)) + 1, F.least(span["start"], F.lit(2 * CONTEXT)))
    value = _rewritten(_digits(F.substring(text, span["start"] + 1, span["end"] - span["start"])), span["kind"])
    spans = spans.select("place", before.alias("before"), value.alias("value"), F.substring(text, span["end"] + 1, F.lit(CONTEXT)).alias("after"))
    spans = spans.select("place", F.length("before").alias("start"), F.length(F.concat("before", "value")).alias("end"), F.concat("before", "value", "after").alias("text"))
    here = F.array(F.struct("start", "end"))
    loose = spans.select("place", F.explode(F.filter(_candidates(text), lambda one: ~one["plain"] & _touches(one, here))).alias("candidate"), F.lit(1.0).alias("label"))
    rows = plain.union(loose).select((F.col("place") % 4 == 0).alias("held_out"), F.col("candidate.features").alias("features"), "label").persist()
    try:
        if rows.where(~F.col("held_out")).select("label").distinct().count() < 2:
            return None
        learner = GBTClassifier(maxIter=rounds, maxDepth=depth, seed=1, minInstancesPerNode=5)
        model = learner.fit(rows.where(~F.col("held_out")).select(array_to_vector("features").alias("features"), "label"))
        roots = [(float(weight), tree._call_java("rootNode")) for weight, tree in zip(model.treeWeights, model.trees, strict=True)]
        score = F.round(BoostedTrees(roots, 0.0).margin(F.col("features")), 2)
        bins = rows.where("held_out").groupBy(score.alias("score")).agg(F.sum("label").alias("proven"), F.count("*").alias("n")).orderBy(F.desc("score")).collect()
    finally:
        rows.unpersist()
    threshold, proven, n = None, 0.0, 0
    for row in bins:
        proven, n = proven + row["proven"], n + row["n"]
        if proven < precision * n:
            break
        if n >= 50:  # enough candidates to speak for this score; the next scores speak for themselves
            threshold, proven, n = row["score"] - 0.005, 0.0, 0
    return None if threshold is None else BoostedTrees(roots, threshold)


def find_personal_data(docs: DataFrame, trees: BoostedTrees | None, keep: list[str]) -> DataFrame:
    """Personal data in every whole text: ``row`` (a struct of the columns in ``keep``), ``text``, ``proven`` and ``spans``.

    ``proven`` has the spans in strict formats, ``spans`` those and the ones that the trees add, both sorted by
    start, with start and end in characters (end exclusive).  Spans of different kinds may overlap.  A null or
    empty text has none.  Repeated rows are judged each on their own.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    found = docs.select(F.struct(*keep).alias("row"), "text", proven_spans(text).alias("proven"), (_candidates(text) if trees else F.lit(None)).alias("candidates"))
    if trees is None:
        return found.select("row", "text", "proven", F.col("proven").alias("spans"))
    likely = F.filter("candidates", lambda candidate: ~candidate["plain"] & ~_touches(candidate, F.col("proven")) & trees.selects(candidate["features"]))
    likely = F.transform(likely, lambda candidate: F.struct(candidate["start"], F.lit(len(KINDS)).alias("place"), candidate["end"], F.lit(LIKELY).alias("kind")))
    return found.select("row", "text", "proven", F.array_sort(F.concat("proven", likely.cast(f"array<{SPAN}>"))).alias("spans"))


def redacted(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets; of overlapping spans the first is named."""

    def cut(done: Column, span: Column) -> Column:
        kept = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        fresh = span["start"] >= done["at"]
        out = F.when(fresh, F.concat(done["out"], kept, F.lit("["), F.upper(span["kind"]), F.lit("]"))).otherwise(done["out"])
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), out.alias("out"))

    finish = lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), cut, finish)).otherwise(text)
