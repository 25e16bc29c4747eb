"""Secrets in texts: long mixed strings, filtered by a random forest.

Any long run of letters and digits is a candidate, most of which are checksums, identifiers or words.
The forest is trained on labelled findings and looks at the candidate's length, how often its
characters change class, how much of it is dictionary words, where the text comes from and which words stand next to it.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codeframe.llm.spans import CONTEXT, find_spans, no_spans
from codeframe.llm.tables import materialize

# An equals sign belongs to a candidate only as padding at its end; elsewhere it parts a name from its value.
CANDIDATE = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{16,}+(?:={1,2}+(?![A-Za-z0-9+/_-]))?+"
TRAIN_ROWS = 10_000
TREES = 30
DEPTH = 6
MIN_PROBABILITY = 0.5

# Words that show up in placeholders and identifiers but hardly in random strings.
DICTIONARY = ("access", "admin", "api", "auth", "build", "change", "client", "code", "config", "data", "default", "demo",
              "document", "dummy", "example", "fake", "file", "foo", "image", "index", "key", "local", "login", "main",
              "model", "module", "name", "number", "page", "part", "password", "placeholder", "public", "replace",
              "sample", "secret", "server", "service", "session", "static", "string", "system", "table", "test", "token",
              "type", "user", "value", "version", "your")
SECRET_WORDS = r"secret|token|passw|pwd|api.?key|access.?key|auth|bearer|credential|private"
DIGEST_WORDS = r"sha|md5|checksum|digest|commit|revision|uuid|guid|etag|hash|integrity|isbn|build|version|\bid\b"
TEST_PATHS = r"test|example|sample|fixture|mock|doc|lock|vendor"


def features(value: Column, left: Column, right: Column, path: Column) -> dict[str, Column]:
    """What the forest looks at, as numbers."""
    size = F.char_length(value)
    words = F.regexp_replace(F.lower(value), "|".join(DICTIONARY), "")
    near = F.lower(F.right(left, F.lit(24)))
    return {
        "size": size,
        "digit_share": F.regexp_count(value, F.lit("[0-9]")) / size,
        "upper_share": F.regexp_count(value, F.lit("[A-Z]")) / size,
        "changes": F.regexp_count(value, F.lit("[A-Z](?=[^A-Z])|[a-z](?=[^a-z])|[0-9](?=[^0-9])")) / size,
        "marks": F.regexp_count(value, F.lit("[+/_=-]")) / size,
        "hexadecimal": value.rlike("^[0-9A-Fa-f]+$").cast("int"),
        "dictionary": 1 - F.char_length(words) / size,
        "test_path": F.coalesce(F.lower(path).rlike(TEST_PATHS), F.lit(False)).cast("int"),
        "secret_word": near.rlike(SECRET_WORDS).cast("int"),
        "digest_word": near.rlike(DIGEST_WORDS).cast("int"),
        "assigned": left.rlike("[=:]\\s*[\"']?$").cast("int"),
        "quoted": (left.rlike("[\"']$") & right.rlike("^[\"']")).cast("int"),
    }


def _with_features(rows: DataFrame) -> DataFrame:
    columns = features(*[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("value", "left", "right", "path")])
    return rows.withColumns({f"f_{k}": F.coalesce(v.cast("double"), F.lit(0.0)) for k, v in columns.items()})


def train_filter(findings: DataFrame, train_rows: int = TRAIN_ROWS) -> PipelineModel | None:
    """A forest fitted on labelled findings: value, left, right, path, is_secret.

    At most ``train_rows`` findings are used, in hash order.  Rows without a label or value are ignored; None if the
    findings don't hold both labels.
    """
    known = findings.where("is_secret is not null and value <> ''")
    rows = _with_features(known.orderBy(F.xxhash64("value", "left"), "value").limit(train_rows))
    rows = materialize(rows.withColumn("label", F.col("is_secret").cast("double")), "findings")
    if rows.select("label").distinct().count() < 2:
        return None
    vector = VectorAssembler(inputCols=[c for c in rows.columns if c.startswith("f_")], outputCol="features")
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=1)
    return PipelineModel([vector, forest.fit(vector.transform(rows.coalesce(1)))])


def _with_names(spans: Column) -> Column:
    """Spans whose left context goes on into the candidate before, which may be the name that a value is assigned to."""
    def longer(found: Column) -> Column:
        def left(s: Column, i: Column) -> Column:
            before = F.get(found, i - 1)
            touches = before["finish"] + F.char_length(s["left"]) == s["start"]
            return F.when(touches, F.right(F.concat(before["value"], s["left"]), F.lit(CONTEXT))).otherwise(s["left"])

        return F.transform(found, lambda s, i: s.withField("left", left(s, i)))

    return F.transform(F.array(spans), longer)[0]


def scan(docs: DataFrame, model: PipelineModel | None, key: str = "doc_id", text: str = "text",
         path: str = "source", min_probability: float = MIN_PROBABILITY) -> DataFrame:
    """Every candidate of every text with the forest's verdict.

    Columns doc_id, start and finish (code points), digest (SHA-256 of the candidate, which is not itself
    repeated), probability and is_secret.  Null and short texts have no candidates.  Without a model every
    candidate counts as a secret with a null probability.
    """
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    spans = F.when(body.rlike("[0-9]"), find_spans(body, CANDIDATE)).otherwise(no_spans())
    found = docs.select(F.col(f"`{key}`").alias("doc_id"), F.col(f"`{path}`").alias("path"), F.explode(_with_names(spans)).alias("s"))
    found = found.select("doc_id", "path", "s.*")
    if model is None:
        scored = found.withColumn("probability", F.lit(None).cast("double"))
    else:
        scored = model.transform(_with_features(found)).withColumn("probability", vector_to_array("probability")[1])
    return scored.select("doc_id", "start", "finish", F.sha2("value", 256).alias("digest"), "probability",
                         F.coalesce(F.col("probability") >= min_probability, F.lit(True)).alias("is_secret"))
