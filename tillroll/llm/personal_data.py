"""Finds personal data in texts: emails, IP addresses, card and phone numbers, and secrets.

Four kinds have fixed formats and are always reported.  Beyond them, generators with
high recall propose more spans, which may overlap: phone numbers in other formats,
long strings that could be passwords or keys, and whatever is assigned to a word
like "password".  Gradient-boosted trees score each
by its format and by the words before it, and those above a threshold set on
held-out examples are added.  Everything runs inside the JVM.
"""

from __future__ import annotations

import random
from functools import lru_cache

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.bind import bind

KINDS = ("email", "ip", "card", "phone", "secret")
_MAIL = r"[A-Za-z0-9._%+-]"


def _whole(run: str, rest: str) -> str:
    """``run+rest`` tried only where a run starts or the last match ended: no other start can match more."""
    return rf"(?:(?<!{run})|\G){run}++{rest}"


#: Formats that are always reported, if the check after them holds.
FORMATS = {
    "email": _whole(_MAIL, r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    "ip": _whole("[0-9]", r"\.[0-9]++\.[0-9]++\.[0-9]++"),
    "card": r"[0-9]++(?:[\x20-][0-9]++)*+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_SECRET_WORD = r"(?:pass(?:word|wd)?|pwd|token|secret|api.?key|access.?key|credential|bearer)"
_ASSIGNED = rf"(?i){_SECRET_WORD}[\"']?\s{{0,2}}[=:]"
#: Further candidates, of which most are harmless: the kind, the pattern, and what texts with a match contain.
PROPOSALS = [
    ("phone", r"(?<![0-9A-Za-z+.(-])[(0-9][0-9\x20().-]{6,18}[0-9](?![0-9A-Za-z])", "[0-9]"),
    ("secret", r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{10,}+", "[0-9]"),
    # Up to the closing quote, or without the punctuation that ends a sentence.
    ("secret", rf"(?<=[=:\s\"'])(?<={_ASSIGNED}\s{{0,2}}[\"']?)(?![=:\"'])(?:(?<=\")[^\s\"]++(?=\")|(?<=')[^\s']++(?=')|\S*[^\s.,;)\]}}\"'])", _ASSIGNED),
]
_BYTE_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
CONTEXT_CHARS = 24
SECRET_WORDS = rf"(?i){_SECRET_WORD}\W*$"
PHONE_WORDS = r"(?i)(phone|tel|telephone|mobile|cell|call|fax|whatsapp)\W*$"

#: Made-up examples that the trees learn from; a fourth is held out for the threshold.
EXAMPLES = 4000
#: Of the held-out candidates above the threshold, this share must be personal data.
PRECISION = 0.98
FEATURES = ["size", "digits", "letters", "capitals", "marks", "groups", "variety", "assigned", "equated", "quoted", "secret_word", "phone_word", "is_secret"]


_DOCUMENT = ["doc_id", "version"]


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _checked(kind: str, match: Column) -> Column:
    """Whether a match of a fixed format is valid."""
    count = F.length(_digits(match))
    return {
        "email": F.lit(True),
        "ip": match.rlike(rf"^{_BYTE_PART}(?:\.{_BYTE_PART}){{3}}$"),
        "card": count.between(13, 19) & F.call_function("luhn_check", _digits(match)),
        "phone": count.between(9, 15),
    }[kind]


def _matches(texts: DataFrame, kind: str, pattern: str, possible: str) -> DataFrame:
    """(doc_id, version, kind, match, before, start, end) of all matches, in code points.

    The gaps between matches give their places, row by row, since documents can be
    repeated.  Only texts that contain ``possible`` are searched.
    """
    found = texts.where(F.col("text").rlike(possible)).select(
        *_DOCUMENT,
        F.monotonically_increasing_id().alias("row"),
        F.regexp_extract_all("text", F.lit(pattern), F.lit(0)).alias("found"),
        F.split("text", pattern, -1).alias("gaps"),
    )
    part = lambda gaps: F.transform(
        "found", lambda match, i: F.struct(match.alias("match"), F.length(F.get(gaps, i)).alias("gap"), F.right(F.get(gaps, i), F.lit(CONTEXT_CHARS)).alias("before"))
    )
    parts = bind("gaps", part)
    each = found.where(F.size("found") > 0).select(*_DOCUMENT, "row", F.posexplode(parts).alias("number", "part")).select(*_DOCUMENT, "row", "number", "part.*")
    end = F.sum(F.col("gap") + F.length("match")).over(Window.partitionBy("row").orderBy("number"))
    return each.select(*_DOCUMENT, F.lit(kind).alias("kind"), "match", "before", (end - F.length("match")).alias("start"), end.alias("end"))


def _with_features(candidates: DataFrame) -> DataFrame:
    match, before = F.col("match"), F.col("before")
    count = lambda pattern: F.regexp_count(match, F.lit(pattern)).cast("double")
    flag = lambda condition: condition.cast("double")
    return candidates.select(
        "*",
        F.length(match).cast("double").alias("size"),
        count("[0-9]").alias("digits"),
        count("[a-z]").alias("letters"),
        count("[A-Z]").alias("capitals"),
        count("[^A-Za-z0-9]").alias("marks"),
        count("[0-9]+").alias("groups"),
        F.size(F.array_distinct(F.split(match, ""))).cast("double").alias("variety"),
        flag(before.rlike(r"[=:]\s*[\"']?$")).alias("assigned"),
        flag(before.rlike(r"=\s*[\"']?$")).alias("equated"),
        flag(before.rlike(r"[\"']$")).alias("quoted"),
        flag(before.rlike(SECRET_WORDS)).alias("secret_word"),
        flag(before.rlike(PHONE_WORDS)).alias("phone_word"),
        flag(F.col("kind") == "secret").alias("is_secret"),
    )


def made_up_examples(rows: int = EXAMPLES) -> list[tuple[str, str, str, float, bool]]:
    """(kind, match, before, label, held_out): invented candidates in invented contexts."""
    rng = random.Random(1)
    digits = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    code = lambda letters: "7" + "".join(rng.choice(letters) for _ in range(rng.randrange(11, 60)))
    password = lambda letters: "".join(rng.choice(letters) for _ in range(rng.randrange(5, 16)))
    cases = [
        ("secret", lambda: code("0123456789abcdef"), ['token = "', "token: ", "api_key=", "secret = '", "access key "], 1.0),
        ("secret", lambda: code("0123456789abcdefRkXwqT_"), ["password=", "pwd: ", 'password = "', "bearer "], 1.0),
        ("secret", lambda: password("abcdefghkmnorstuwxyz") + digits(rng.randrange(1, 4)), ["password=", "pwd: ", "password: ", "secret='"], 1.0),
        ("secret", lambda: password("abdeghkmnorstuwxyABDEKRT3457") + digits(1) + rng.choice(["", "!", "x", "$k"]), ["password=", "pwd: ", "password: ", "secret='"], 1.0),
        ("secret", lambda: password("abcdefghiklmnoprstuwyz"), ["password=", "pwd=", 'password = "', "secret='"], 1.0),
        ("phone", lambda: f"{digits(3)}-{digits(3)}-{digits(4)}", ["call ", "phone: ", "tel. ", "mobile "], 1.0),
        ("phone", lambda: f"({digits(3)}) {digits(3)}-{digits(4)}", ["phone ", "fax: ", "tel: ", "call "], 1.0),
        ("secret", lambda: rng.choice(["appendix", "building", "generation", "version-"]) + digits(3), ["see ", "in ", "of the ", ", "], 0.0),
        ("secret", lambda: rng.choice(["the", "required", "please", "patience", "forgotten", "unknown", "a", "Optional"]), ["password: ", "the secret: ", "token: ", "pass: "], 0.0),
        ("secret", lambda: rng.choice(["None", "null", "true", "self", "x"]), ["password=", "token = ", "secret=", "pwd="], 0.0),
        ("secret", lambda: digits(rng.randrange(10, 20)), ["order ", "no. ", "article ", "the "], 0.0),
        ("secret", lambda: f"20{digits(2)}-{digits(2)}-{digits(4)}", ["on ", "since ", "id "], 0.0),
        ("phone", lambda: f"{digits(4)} {digits(4)}", ["from ", "between ", "the years ", "about "], 0.0),
        ("phone", lambda: f"{digits(3)}.{digits(3)}.{digits(3)}", ["costs ", "population ", "= ", "total: "], 0.0),
        ("phone", lambda: f"20{digits(2)}-{digits(2)}-{digits(2)}", ["on ", "dated ", "until ", ": "], 0.0),
        ("phone", lambda: digits(rng.randrange(8, 20)), ["the ", "and ", ". ", "item "], 0.0),
        ("phone", lambda: ".".join(digits(rng.randrange(1, 4)) for _ in range(4)), ["at ", "to ", "the ", "from "], 0.0),
    ]
    out = []
    for _ in range(rows):
        kind, match, before, label = rng.choice(cases)
        out.append((kind, match(), rng.choice(["", "and ", "Its "]) + rng.choice(before), label, rng.random() < 0.25))
    return out


def _scored(model: PipelineModel, candidates: DataFrame) -> DataFrame:
    return model.transform(_with_features(candidates)).withColumn("score", vector_to_array("probability")[1])


@lru_cache(maxsize=1)
def span_model(spark: SparkSession) -> tuple[PipelineModel, float]:
    """Trees over the made-up examples, and the lowest score with the wanted precision on held-out ones."""
    examples = spark.createDataFrame(made_up_examples(), "kind string, match string, before string, label double, held_out boolean").coalesce(1)
    trees = GBTClassifier(labelCol="label", maxIter=10, maxDepth=3, stepSize=0.3, seed=1)
    model = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), trees]).fit(_with_features(examples.where("not held_out")))
    above = Window.orderBy(F.desc("score")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    held = _scored(model, examples.where("held_out")).select("score", F.avg("label").over(above).alias("precision"))
    lowest = held.where(F.col("precision") >= PRECISION).agg(F.min("score")).first()[0]
    return model, max(0.5, 1.0 if lowest is None else lowest)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, spans) for each row of ``docs`` (doc_id, text).

    ``spans`` lists (rank, start, kind, end, base) by kind, in the order of
    ``KINDS``, then start; places count code points, the end excluded.  ``base``
    marks matches of the fixed formats.  An added span never overlaps one of them.
    A null text has none.  Every row gets the spans of its own text, also where a
    row or a ``doc_id`` is repeated.  Rows without a ``doc_id`` are left out, and
    other columns ignored.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("version")).where("doc_id is not null")
    base = None
    for kind, pattern in FORMATS.items():
        matches = _matches(texts, kind, pattern, {"email": "@", "phone": r"\+[0-9]"}.get(kind, "[0-9]")).where(_checked(kind, F.col("match")))
        base = matches if base is None else base.unionByName(matches)
    model, threshold = span_model(docs.sparkSession)
    proposed = None
    for kind, pattern, possible in PROPOSALS:
        matches = _matches(texts, kind, pattern, possible)
        proposed = matches if proposed is None else proposed.unionByName(matches)
    added = _scored(model, proposed).where(F.col("score") >= threshold)
    columns = [*_DOCUMENT, "kind", "start", "end"]
    spans = base.select(*columns, F.lit(True).alias("base")).unionByName(added.select(*columns, F.lit(False).alias("base")))
    # Added spans give way to fixed formats that end after their start or start before their end.
    base_end, base_start = F.when(F.col("base"), F.col("end")), F.when(F.col("base"), F.col("start"))
    earlier = Window.partitionBy(*_DOCUMENT).orderBy("start", F.desc("base")).rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy(*_DOCUMENT).orderBy("start", F.desc("base")).rowsBetween(1, Window.unboundedFollowing)
    free = F.coalesce(F.max(base_end).over(earlier), F.lit(0)) <= F.col("start")
    free &= F.coalesce(F.min(base_start).over(later), F.col("end")) >= F.col("end")
    kept = spans.withColumn("free", free).where("base or free")
    rank = F.array_position(F.array(*[F.lit(k) for k in KINDS]), F.col("kind"))
    grouped = kept.groupBy(*_DOCUMENT).agg(F.array_sort(F.collect_set(F.struct(rank.alias("rank"), "start", "kind", "end", "base"))).alias("spans"))
    return texts.select(*_DOCUMENT).join(grouped, _DOCUMENT, "left").select("doc_id", F.coalesce("spans", F.array().cast(grouped.schema["spans"].dataType)).alias("spans"))
