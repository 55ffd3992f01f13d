"""Personal data: exact formats, and further candidates chosen by boosted trees.

Four formats are certain: e-mail addresses, IP addresses, payment card numbers and
international phone numbers, each with its own check. Beyond them, high-recall patterns
propose overlapping spans: numbers written in groups, anything around an ``@``, long
identifiers. Gradient-boosted trees judge each proposal by its format and its surroundings.
They learn from the proposals that a certain format confirms against those it refutes, so they
carry its experience over to variants that the strict patterns miss. The probability from
which a proposal is taken is set on rows held out from training, so that the wanted share of
the chosen ones is right.

Everything runs as DataFrame expressions and MLlib stages.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm.common import read, stored, text_or_empty

PART = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
SPANS = "array<struct<kind:string,start:int,stop:int>>"


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    doubled = lambda d: F.when(d > 4, d * 2 - 9).otherwise(d * 2)
    values = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(doubled(d.cast("int"))))
    return F.aggregate(values, F.lit(0), lambda total, value: total + F.coalesce(value, F.lit(0))) % 10 == 0


def digits_of(span: Column) -> Column:
    return F.regexp_replace(span, "[^0-9]", "")


def is_card(span: Column) -> Column:
    digits = digits_of(span)
    return F.when(F.length(digits).between(13, 19), luhn(digits)).otherwise(False)


#: The certain formats in the order of the results: a cheap test of the text, the pattern, and
#: the check of a match. Possessive quantifiers keep long texts from deep recursion. Where a
#: pattern starts with a long run, it is tried only where the run or the search starts: from
#: anywhere else inside the run the outcome is the same.
FORMATS = {
    "email": ("@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", lambda s: F.lit(True)),
    "ip": (r"[0-9]\.[0-9]", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", lambda s: s.rlike(rf"\A{PART}\.{PART}\.{PART}\.{PART}\z")),
    "card": (r"[0-9](?:[ -]?[0-9]){12}", r"[0-9](?:[ -]?[0-9])++", is_card),
    "phone": (r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", lambda s: F.length(digits_of(s)).between(9, 15)),
}
#: Patterns that propose further spans.
PROPOSALS = {
    "contact": ("@", r"(?:\G|(?<![^\s@]))[^\s@]++@[^\s@]++", lambda s: F.lit(True)),
    "number": (r"[0-9][ ().0-9-]{5,}[0-9]", r"[+(]?[0-9](?:[ ().-]{0,3}[0-9])++", lambda s: F.length(digits_of(s)) >= 7),
    "token": (r"[A-Za-z0-9_-]{20}", r"[A-Za-z0-9_-]{20,}+", lambda s: s.rlike("[0-9]")),
}
#: Characters of the text that are looked at before a proposal.
AROUND = 12


def spans(text: Column, kind: str, test: str, pattern: str, valid) -> Column:
    """Leftmost non-overlapping matches that pass ``valid``, in code points from 0, end exclusive.

    The text between matches gives their places: a match starts where the lengths of all
    earlier gaps and matches end.
    """
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"))
    none = F.expr("cast(array() as array<struct<kind:string,start:int,stop:int,span:string>>)")

    def step(done: Column, piece: Column) -> Column:
        start = done["place"] + F.length(piece["gap"])
        stop = start + F.coalesce(F.length(piece["hit"]), F.lit(0))
        found = F.struct(F.lit(kind).alias("kind"), start.alias("start"), stop.alias("stop"), piece["hit"].alias("span"))
        keep = piece["hit"].isNotNull() & valid(piece["hit"])
        return F.struct(stop.alias("place"), F.when(keep, F.concat(done["found"], F.array(found))).otherwise(done["found"]).alias("found"))

    walked = F.aggregate(pieces, F.struct(F.lit(0).alias("place"), none.alias("found")), step, lambda done: done["found"])
    return F.when(text.rlike(test), walked).otherwise(none)


def scanned(docs: DataFrame) -> DataFrame:
    """The certain spans of each row and its proposals with what stands before them.

    The text itself is left behind; ``row`` numbers the rows for the way back.
    """
    text = F.col("_text")
    certain = {kind: spans(text, kind, *rule) for kind, rule in FORMATS.items()}
    proposed = F.concat(*(spans(text, kind, *rule) for kind, rule in PROPOSALS.items()))
    before = lambda s: F.substring(text, F.greatest(s["start"] - AROUND + 1, F.lit(1)), F.least(s["start"], F.lit(AROUND)))
    rows = docs.withColumn("_text", text_or_empty()).withColumns({**certain, "proposed": proposed})
    rows = rows.withColumn("proposed", F.transform("proposed", lambda s: s.withField("before", before(s))))
    rows = rows.withColumns({k: F.transform(k, lambda s: s.dropFields("span")) for k in FORMATS})
    return rows.select("doc_id", F.monotonically_increasing_id().alias("row"), *FORMATS, "proposed")


def described(rows: DataFrame) -> DataFrame:
    """One row per proposal with its features and whether a certain span confirms it."""
    certain = F.concat(*FORMATS)
    one = rows.select("row", certain.alias("certain"), F.explode("proposed").alias("p"))
    span, length = F.col("p.span"), F.length("p.span")
    count = lambda pattern: F.length(F.regexp_replace(span, pattern, "")).cast("double")
    features = {
        "length": length.cast("double"),
        "digits": count("[^0-9]"),
        "letters": count("[^A-Za-z]"),
        "capitals": count("[^A-Z]"),
        "marks": count("[A-Za-z0-9]"),
        "dots": count(r"[^.]"),
        "groups": F.size(F.split(span, r"[^A-Za-z0-9]+")).cast("double"),
        "plus": span.startswith("+").cast("double"),
        "at": span.contains("@").cast("double"),
        "quoted": F.col("p.before").rlike("[\"']\\z").cast("double"),
        "assigned": F.col("p.before").rlike("[=:]\\s*[\"']?\\z").cast("double"),
        "after_word": F.col("p.before").rlike(r"\p{L}[\s]*\z").cast("double"),
        "number_kind": (F.col("p.kind") == "number").cast("double"),
        "token_kind": (F.col("p.kind") == "token").cast("double"),
    }
    inside = F.exists("certain", lambda c: (c["start"] < F.col("p.stop")) & (c["stop"] > F.col("p.start")))
    described = one.select("row", "p", inside.cast("double").alias("label"), *(f.alias(f"f_{n}") for n, f in features.items()))
    return VectorAssembler(inputCols=[c for c in described.columns if c.startswith("f_")], outputCol="features").transform(described)


def fit(candidates: DataFrame, precision: float) -> tuple[GBTClassificationModel, float] | None:
    """Trees fitted on four fifths of the proposals, and the probability from which the held-out
    fifth is right with ``precision``; None if only one label occurs.

    Proposals with the same features and label are one row that weighs as many.
    """
    held_out = (F.xxhash64("p.span", "p.before", "row") % 5 == 0).alias("held_out")
    rows = stored(candidates.groupBy("features", "label", held_out).agg(F.count("*").cast("double").alias("n")), "pii-proposals")
    train, test = rows.where("not held_out"), rows.where("held_out")
    if train.select("label").distinct().count() < 2:
        return None
    model = GBTClassifier(maxIter=10, maxDepth=4, stepSize=0.3, seed=7, weightCol="n").fit(train)
    scored = model.transform(test).select(F.round(vector_to_array("probability")[1], 2).alias("p"), "label", "n")
    counts = sorted(((r["p"], r["n"], r["good"]) for r in scored.groupBy("p").agg(F.sum("n").alias("n"), F.sum(F.col("label") * F.col("n")).alias("good")).collect()), reverse=True)
    threshold, total, good = 1.01, 0, 0.0
    for p, n, right in counts:
        total, good = total + n, good + right
        if good >= precision * total:
            threshold = p
    return model, max(threshold - 0.005, 0.5)


def find_personal_data(docs: DataFrame, precision: float = 0.9) -> DataFrame:
    """Spans of personal data: ``doc_id``, one array per certain format, and ``added``.

    ``docs`` has ``doc_id`` and ``text``; a null or empty text has no spans, and every row gets
    its row, repeated ones too. ``added`` holds the spans that the trees chose among proposals
    that overlap no certain span. Spans count code points from 0, end exclusive. The trees learn
    from all proposals and judge them all.
    """
    rows = stored(scanned(docs), "pii-rows")
    candidates = described(rows.where(F.size("proposed") > 0))
    fitted = fit(candidates, precision)
    if fitted is None:
        return rows.select("doc_id", *FORMATS, F.expr(f"cast(array() as {SPANS})").alias("added"))
    model, threshold = fitted
    chosen = (
        model.transform(candidates.where("label = 0"))
        .where(vector_to_array("probability")[1] >= threshold)
        .groupBy("row")
        .agg(F.array_sort(F.collect_set(F.struct("p.kind", "p.start", "p.stop"))).alias("added"))
    )
    return rows.join(chosen, "row", "left").select(
        "doc_id", *FORMATS, F.coalesce("added", F.expr(f"cast(array() as {SPANS})")).alias("added")
    )


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: counts of the certain formats, a digest of their spans, and all spans."""
    found = find_personal_data(read(spark, tables_dir, "documents").select("doc_id", "text"))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")
    return found.select(
        "doc_id",
        *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in FORMATS),
        F.sha2(written(F.concat(*FORMATS)), 256).alias("base_sha256"),
        written(F.concat(*FORMATS, "added")).alias("spans"),
    )
