"""Find and redact personal data: exact formats, and more candidates judged by gradient-boosted trees.

Everything here is column expressions and Spark ML, so texts never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

# Each pattern starts only where a match can start and never gives characters back, so that a long run of
# letters or digits is read once.  The matches are those of the plain patterns
#   email  [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
#   ip     [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
#   card   [0-9]([\x20-]?[0-9])+            with at least 12 digits
#   phone  \+[0-9][\x20().0-9-]+[0-9]
FORMATS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){11,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
IP_PARTS = r"^0*(25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})(\.0*(25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})){3}$"

# Generators of further candidates.  They aim at recall: national phone numbers, card-like groups inside longer
# runs, and addresses that spell out the signs.
GENERATORS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++\x20?(?:@|\(at\)|\[at\])\x20?[A-Za-z0-9-]++"
             r"(?:(?:\.|\x20?\(dot\)\x20?|\x20?\[dot\]\x20?)[A-Za-z0-9-]++)++",
    "card": r"[0-9]{4}(?:[\x20-]?[0-9]{4}){2}[\x20-]?[0-9]{1,7}",
    "phone": r"(?:\+[0-9]{1,3}[\x20.-]?)?\(?[0-9]{3}\)?[\x20.-]?[0-9]{3}[\x20.-]?[0-9]{4}",
}
CUES = r"(?i)(phone|tel|call|fax|mobile|card|visa|credit|mail|contact|write)\W*\w*\W*$"
CONTEXT = 24

DOMAIN_END = r"(?i)(\.|[(\[]dot[)\]])\x20?(com|org|net|edu|gov|mil|info|biz|[a-z]{2})$"

MADE_SPANS = 2_000
TREES = 20
DEPTH = 4
PRECISION = 0.95
MIN_CALIBRATION_ROWS = 20
BLOCK = 256

_SPAN = "struct<start:int,order:int,end:int,kind:string,value:string,before:string,after:string>"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def _spans(text: Column, pattern: str, kind: str) -> Column:
    """All matches of a pattern with their places in code points and the text around them.

    The text between the matches gives their places.  They are added up in blocks, as appending to an array
    copies it.
    """
    def steps(x: Column) -> Column:
        n = F.size(x["values"])
        return F.zip_with(F.zip_with(F.slice(x["gaps"], F.lit(1), n), x["values"], lambda g, v: F.struct(g.alias("gap"), v.alias("value"))),
                          F.slice(x["gaps"], F.lit(2), n),
                          lambda s, after: F.struct(F.char_length(s["gap"]).alias("gap"), s["value"].alias("value"),
                                                    F.right(s["gap"], F.lit(CONTEXT)).alias("before"), F.left(after, F.lit(CONTEXT)).alias("after")))

    def add(state: Column, x: Column) -> Column:
        start = state["at"] + x["gap"]
        end = start + F.char_length(x["value"])
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("order"), end.alias("end"), F.lit(kind).alias("kind"),
                        x["value"].alias("value"), x["before"].alias("before"), x["after"].alias("after"))
        return F.struct(end.alias("at"), F.concat(state["done"], F.array(span)).alias("done"))

    def add_block(state: Column, block: Column) -> Column:
        inner = F.aggregate(block, F.struct(state["at"].alias("at"), F.array().cast(f"array<{_SPAN}>").alias("done")), add)
        return _let(inner, lambda r: F.struct(r["at"].alias("at"), F.concat(state["done"], F.array(r["done"])).alias("done")))

    def placed(all_steps: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(all_steps) - 1) / BLOCK).cast("int")),
                             lambda b: F.slice(all_steps, b * BLOCK + 1, F.lit(BLOCK)))
        start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{_SPAN}>>").alias("done"))
        return F.flatten(F.aggregate(blocks, start, add_block, lambda s: s["done"]))

    def found(values: Column) -> Column:
        with_gaps = F.struct(values.alias("values"), F.split(text, pattern, -1).alias("gaps"))
        return F.when(F.size(values) > 0, _let(_let(with_gaps, steps), placed)).otherwise(F.array().cast(f"array<{_SPAN}>"))

    return _let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), found)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid(kind: str, span: Column) -> Column:
    value = span["value"]
    if kind == "ip":
        return value.rlike(IP_PARTS)
    if kind == "card":
        return F.char_length(_digits(value)).between(12, 19) & F.call_function("luhn_check", _digits(value))
    if kind == "phone":
        return F.char_length(_digits(value)).between(9, 15)
    return F.lit(True)


def _features(span: Column) -> Column:
    """Format and context of a span.  A country code is left out of the format.

    The context ends at the next candidate, so a lone space there means a number beside the span.
    """
    value = F.regexp_replace(span["value"], r"^\+[0-9]{1,3}[\x20.-]?", "")
    flags = [value.contains("("), value.contains("@"), F.call_function("luhn_check", _digits(value)), value.rlike("[0-9]{4}$"),
             span["before"].rlike("[A-Za-z0-9_=\"/]$"), span["after"].rlike("^[A-Za-z0-9_\"/]"), span["before"].rlike(CUES),
             value.rlike(r"[(\[](at|dot)[)\]]"), value.rlike(DOMAIN_END), span["value"].startswith("+"),
             value.contains("-"), span["before"].rlike(r"([0-9][\x20.,-]|^\x20)$") | span["after"].rlike(r"^([\x20.,-][0-9]|\x20$)")]
    counts = [F.char_length(_digits(value)), F.char_length(value), F.size(F.split(value, "[^0-9]+"))]
    return F.array(*[F.coalesce(c.cast("double"), F.lit(0.0)) for c in [*counts, *flags]])


def _with_spans(rows: DataFrame, text: str) -> DataFrame:
    """Add ``_base`` (valid exact formats) and ``_more`` (candidates that overlap none of them)."""
    # Most texts lack the signs that a format needs; one look for them spares the search.
    column = F.col(text)
    rows = rows.withColumns({"_address": column.contains("@") | column.contains("(at)") | column.contains("[at]"),
                             "_number": column.rlike("[0-9]")})
    needs = {kind: F.col("_address" if kind == "email" else "_number") for kind in KINDS}

    def spans(patterns: dict[str, str], kind: str) -> Column:
        return F.when(needs[kind], _spans(column, patterns[kind], kind)).otherwise(F.array().cast(f"array<{_SPAN}>"))

    base = [F.filter(spans(FORMATS, kind), partial(_valid, kind)) for kind in FORMATS]
    more = [spans(GENERATORS, kind) for kind in GENERATORS]
    found = rows.withColumns({"_base": F.array_sort(F.concat(*base)), "_all": F.concat(*more)})
    apart = F.filter("_all", lambda c: ~F.exists("_base", lambda b: (b["start"] < c["end"]) & (c["start"] < b["end"])))
    return found.withColumn("_more", apart).drop("_all", "_address", "_number")


@dataclass
class SpanModel:
    """Boosted trees over the span features, and the score from which each kind is accepted."""

    margin: Callable[[Column], Column]
    thresholds: dict[str, float]

    def accepts(self, span: Column) -> Column:
        score = _let(_features(span), self.margin)
        accepted = F.lit(False)
        for kind, limit in self.thresholds.items():
            accepted = accepted | ((span["kind"] == kind) & (score >= limit))
        return accepted


def _tree(node, x: Column) -> Column:
    """A fitted tree as a column expression."""
    if node.getClass().getSimpleName() == "LeafNode":
        return F.lit(float(node.prediction()))
    split = node.split()
    return F.when(x[split.featureIndex()] <= float(split.threshold()), _tree(node.leftChild(), x)).otherwise(_tree(node.rightChild(), x))


def _made_spans(texts: DataFrame, count: int) -> DataFrame:
    """About ``MADE_SPANS`` made-up valid spans of each kind, set between words of the ``count`` texts."""
    copies = texts.where(F.pmod(F.xxhash64("_text", F.lit(2)), F.lit(max(1, count))) < MADE_SPANS).select(
        "_text", F.explode(F.sequence(F.lit(1), F.lit(-(-MADE_SPANS // max(1, count))))).alias("copy"))
    drawn = copies.select("_text", F.xxhash64("_text", "copy").alias("pick")).withColumns({
        "at": F.pmod("pick", F.char_length("_text") + 1).cast("int"),
        "digits": F.lpad(F.pmod(F.xxhash64("pick"), F.lit(10 ** 14)).cast("string"), 14, "0")})
    card = F.concat(F.lit("4"), "digits")
    last = F.filter(F.array(*[F.lit(str(d)) for d in range(10)]), lambda d: F.call_function("luhn_check", F.concat(card, d)))[0]
    values = {"email": F.concat(F.lit("name"), F.left("digits", F.lit(3)), F.lit("@example.com")), "card": F.concat(card, last),
              "phone": F.concat(F.lit("+1"), (F.pmod("pick", F.lit(8)) + 2).cast("string"), F.left("digits", F.lit(9)))}
    before = F.regexp_replace(F.substr("_text", F.greatest(F.lit(1), F.col("at") - CONTEXT + 1), F.least(F.lit(CONTEXT), "at")), r"\S+$", "")
    after = F.regexp_replace(F.substr("_text", F.col("at") + 1, F.lit(CONTEXT)), r"^\S+", "")
    return drawn.select("pick", before.alias("before"), after.alias("after"), F.explode(F.array(
        *[F.struct(F.lit(kind).alias("kind"), value.alias("value")) for kind, value in values.items()])).alias("s")).select(
        "pick", "s.kind", "s.value", "before", "after")


def _rewritten(spans: DataFrame) -> DataFrame:
    """Two examples from each valid span: one in a form that :data:`FORMATS` miss, and one that only looks like it.

    Ten digits in a row may be a phone number or an identifier; only a word before them, like "call", tells.
    """
    value, before, after = F.col("value"), F.col("before"), F.col("after")
    digits = _digits(value)
    ten = F.right(digits, F.lit(10))
    area, office, line = F.substring(ten, 1, 3), F.substring(ten, 4, 3), F.substring(ten, 7, 4)
    name, domain = F.substring_index(value, "@", 1), F.substring_index(value, "@", -1)
    wrong = F.concat(F.substr(digits, F.lit(1), F.char_length(digits) - 1), F.pmod(F.right(digits, F.lit(1)).cast("int") + 1, F.lit(10)).cast("string"))

    def form(*parts, before=before, after=after) -> Column:
        return F.struct(F.concat(*[F.lit(p) for p in parts]).alias("value"), before.alias("before"), after.alias("after"))

    def in_fours(number: Column) -> Column:
        return F.regexp_replace(number, "([0-9]{4})(?=[0-9])", "$1 ")

    number_before, number_after = F.concat(before, F.lit("120 ")), F.concat(F.lit(" 4512"), after)
    token = {"before": F.concat(before, F.lit("9f3b")), "after": F.concat(F.lit("0e7c"), after)}
    assigned = F.concat(before, F.lit("id="))
    forms = {
        "email": ([form(name, " (at) ", F.regexp_replace(domain, r"\.", " (dot) ")), form(name, "[at]", F.regexp_replace(domain, r"\.", "[dot]")),
                   form(name, " (at) ", domain), form(name, "(at)", domain), form(name, " @ ", domain)],
                  [form(name, " @ 12.50"), form(name, " (at) 3.5"), form(name, " @ self.weight"), form(name, " @ b.T")]),
        "card": ([form(digits, after=number_after), form(digits, before=number_before), form(in_fours(digits), after=number_after)],
                 [form(wrong), form(in_fours(wrong)), form(wrong, after=number_after), form(digits, **token)]),
        "phone": ([form("(", area, ") ", office, "-", line), form("(", area, ")", office, "-", line), form(area, "-", office, "-", line),
                   form(area, ".", office, ".", line), form(area, " ", office, " ", line), form(ten, before=F.lit("call ")),
                   form("(", area, ") ", office, "-", line, after=number_after), form(area, "-", office, "-", line, before=number_before),
                   form("+1 (", area, ") ", office, "-", line, after=number_after), form("+1 ", area, " ", office, " ", line, after=number_after)],
                  [form(ten, **token), form(ten, before=assigned), form(ten, before=F.lit("the order ")), form(ten, after=token["after"]),
                   form(area, " ", office, " ", line, before=number_before, after=number_after),
                   form(area, " ", office, " ", line, before=number_before), form(area, " ", office, " ", line, after=number_after)])}
    picked = F.lit(None)
    for kind, sides in forms.items():
        both = [F.struct(F.lit(label).alias("label"), F.get(F.array(*side), F.pmod("pick", F.lit(len(side))).cast("int")).alias("span"))
                for label, side in zip((1.0, 0.0), sides)]
        picked = F.when(F.col("kind") == kind, F.array(*both)).otherwise(picked)
    return spans.where((F.col("kind") != "phone") | (F.char_length(digits) >= 10)).select("pick", "kind", F.explode(picked).alias("e")).select(
        "pick", "kind", "e.label", "e.span")


def _surely_not(span: Column) -> Column:
    """Candidates that are no personal data whatever stands around them: parts of tokens, failed checksums, prices."""
    in_token = span["value"].rlike("^[0-9]+$") & (span["before"].rlike("[A-Za-z0-9_]$") | span["after"].rlike("^[A-Za-z0-9_]"))
    return (in_token | ((span["kind"] == "card") & ~F.call_function("luhn_check", _digits(span["value"])))
            | ((span["kind"] == "email") & span["value"].rlike("[0-9]$")))


def fit(docs: DataFrame, text: str = "text") -> SpanModel | None:
    """Learn from all texts which candidates look like personal data.

    Whether a candidate in the texts is personal data is not known, so the examples are valid spans, found and
    made up, rewritten into other forms and into look-alikes.  Candidates that can't be personal data are further
    negative examples; all others are left out.  A third of the examples is held back: a kind is accepted from
    the lowest score at which at least 95 % of them are positive.  Returns None where there are no texts.
    """
    texts = docs.select(F.coalesce(F.col(text), F.lit("")).alias("_text"))
    found = _with_spans(texts, "_text").select(F.xxhash64("_text").alias("text_hash"), F.explode(F.concat(
        F.transform("_base", lambda s: F.struct(F.lit(True).alias("valid"), s.alias("span"))),
        F.transform(F.filter("_more", _surely_not), lambda s: F.struct(F.lit(False).alias("valid"), s.alias("span"))))).alias("s")).select(
        F.xxhash64("text_hash", "s.span.start").alias("pick"), "s.valid", "s.span.kind", "s.span.value", "s.span.before", "s.span.after").where("kind != 'ip'")
    found = found.cache()
    valid = found.where("valid").drop("valid").union(_made_spans(texts, docs.count()))
    look_alikes = found.where("NOT valid").select("pick", "kind", F.lit(0.0).alias("label"), F.struct("value", "before", "after").alias("span"))
    rows = _rewritten(valid).union(look_alikes).select(
        (F.pmod(F.xxhash64("pick", F.lit(1)), F.lit(3)) == 0).alias("held"), "label", "kind", _features(F.col("span")).alias("x")).cache()
    try:
        if rows.where(~F.col("held")).select("label").distinct().count() < 2:
            return None
        model = GBTClassifier(featuresCol="features", labelCol="label", maxIter=TREES, maxDepth=DEPTH, seed=1).fit(
            rows.where(~F.col("held")).select("label", array_to_vector("x").alias("features")))
        roots = [(w, t._call_java("rootNode")) for w, t in zip(model.treeWeights, model.trees)]

        def margin(x: Column) -> Column:
            total = F.lit(0.0)
            for weight, root in roots:
                total = total + F.lit(float(weight)) * _tree(root, x)
            return total

        step = F.floor(_let(F.col("x"), margin) * 10) / 10
        scored = rows.where("held").groupBy("kind", step.alias("step")).agg(F.sum("label").alias("hits"), F.count(F.lit(1)).alias("n")).collect()
    finally:
        rows.unpersist()
        found.unpersist()
    thresholds = {}
    for kind in KINDS:
        hits = n = 0
        for r in sorted((r for r in scored if r.kind == kind), key=lambda r: -r.step):
            hits, n = hits + r.hits, n + r.n
            if r.step > 0 and n >= MIN_CALIBRATION_ROWS and hits >= PRECISION * n:
                thresholds[kind] = float(r.step)
    return SpanModel(margin, thresholds)


def find(docs: DataFrame, model: SpanModel | None, text: str = "text") -> DataFrame:
    """(``row``, ``base``, ``spans``): each row of ``docs`` with its exact formats, and with all accepted spans.

    Both are arrays sorted by start and kind, with places in code points (end exclusive).  Null counts as
    empty.  Accepted candidates may overlap each other.
    """
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    found = _with_spans(rows, "_text")
    more = F.filter("_more", model.accepts) if model and model.thresholds else F.array().cast(f"array<{_SPAN}>")
    return found.select("row", F.col("_base").alias("base"), F.array_sort(F.concat("_base", more)).alias("spans"))


def span_report(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: counts of the exact formats, a digest of their places, and all spans as text."""
    found = find(docs.select(key, text), fit(docs, text), text)

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(F.col("row")[key].alias(key), *map(count, KINDS), F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def redact(docs: DataFrame, text: str = "text", length: str | None = None) -> DataFrame:
    """``docs`` with each span replaced by its kind in brackets; overlapping spans become one, named by the first.

    Rows without spans keep their text, nulls included.  ``length`` names a column with the number of
    characters, which is brought up to date where the text changes.
    """
    def cut(state: Column, span: Column) -> Column:
        body = F.col("row")[text]
        new = F.array(F.substr(body, state["at"] + 1, span["start"] - state["at"]), F.concat(F.lit("["), span["kind"], F.lit("]")))
        return F.when(span["start"] >= state["at"], F.struct(span["end"].alias("at"), F.concat(state["parts"], new).alias("parts"))).otherwise(
            F.struct(F.greatest(state["at"], span["end"]).alias("at"), state["parts"].alias("parts")))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    joined = F.aggregate("spans", start, cut, lambda s: F.concat(F.array_join(s["parts"], ""), F.substr(F.col("row")[text], s["at"] + 1)))
    found = find(docs, fit(docs, text), text)
    changed = found.select("row", (F.size("spans") > 0).alias("changed"), F.when(F.size("spans") > 0, joined).otherwise(F.col("row")[text]).alias("new"))
    columns = {c: F.col("row")[c] for c in docs.columns} | {text: F.col("new")}
    if length:
        columns[length] = F.when(F.col("changed"), F.char_length("new").cast(docs.schema[length].dataType)).otherwise(F.col("row")[length])
    return changed.select(*[value.alias(c) for c, value in columns.items()])
