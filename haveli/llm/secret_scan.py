"""Finding secrets in documents: patterns propose, a random forest rejects false positives.

A finding is any value assigned to a name, or a long word with digits, such
as a key, or the password in a URL. The forest judges its length, how its
characters alternate, how much of it is words known from the documents, its
name, the words before and after it and the path of its document. It is
trained from labelled findings. Hashes and ids look like keys, so what
stands around them decides.
Everything runs as DataFrame expressions and Spark's own tree models.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haveli.operators.joins import join_aggregate
from haveli.sources.scratch import Scratch

SECRET_NAMES = ["token", "secret", "password", "passwd", "api_key", "apikey", "auth", "access_key", "private_key", "bearer"]
_SECRET = (
    r"(?:token|secret|passw(?:or)?d|passphrase|pwd|(?:api|access|private|secret)[ _.-]?key|auth|authorization|bearer|credentials?)"
    r"(?![a-z])"
)
#: A name, a sign of assignment, and what may stand before the value itself.
_HEAD = (
    r"(?<![\w.-])([\p{L}_][\w.-]*+)\\?+[\"']?+\s{0,3}+(?:=>|:=|==?|:(?!//))\s{0,3}+"
    r"(?:\\?+[\"'])?+(?:(?i:bearer|basic|token)\s++(?=\S))?+"
)
#: Quoted words without a long one, or all up to white space or the next assignment.
_ASSIGNED = (
    rf"{_HEAD}(?!(?i:[\w.-]{{0,40}}{_SECRET})[\"']?[=:])"
    r"(?:(?<=\")(?:(?![\w+/-]{16})[^\"\n=:])++(?=\")|(?<=')(?:(?![\w+/-]{16})[^'\n=:])++(?=')"
    r"|(?:(?![&,;|?][\"']?[\w.-]{1,40}+[\"']?[=:])\S)++)"
)
#: 16 or more key characters, a digit among them.
_LONG = r"(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])[\w+/-]{16,}+={0,2}+"
#: What stands before the password in a URL such as ``scheme://user:password@host``.
_LOGIN = r"(?<![\w.+-])[A-Za-z][\w.+-]*+://[^\s/:@?#]*+:(?=[^\s/@]++@)"
FINDING = rf"{_LOGIN}[^\s/@]++|{_ASSIGNED}|{_LONG}"
_AROUND = 60
OTHER_NAMES = ["commit", "sha", "sha256", "checksum", "md5", "etag", "digest", "revision", "build", "id", "number", "order"]
#: Words that identifiers, paths and file names are made of in any corpus; the documents' own come on top.
COMMON_WORDS = (
    "the and for with from that this page file image index article version release license example test data user name"
    " list item order number date time report chapter section figure table north south world news home about"
).split()
_OTHER = rf"\b(?:{'|'.join(OTHER_NAMES)})\b"
#: How keys of well-known services begin.
_KEY_FORM = r"^(?:A[KS]IA[0-9A-Z]{16}$|AIza|gh[opsu]_|glpat-|sk_live_|xox[abp]-)"
_PLACEHOLDER = r"(?i)^(?:none|null|nil|true|false|undefined|required|optional|changeme|x+|[*.]+|[$%]?[{<(\[].*|[\w.]+\(.*)$"
FEATURES = (
    "size digits upper lower other marks changes distinct dictionary hexadecimal key_form in_url placeholder secret_name other_name"
    " assigned tight secret_before other_before secret_after other_after sample_path"
).split()


def _share(value: Column, kind: str) -> Column:
    return 1 - F.length(F.regexp_replace(value, f"[{kind}]", "")) / F.length(value)


class SecretModel(NamedTuple):
    """The forest, and the table of words that count as known."""

    forest: PipelineModel
    words: DataFrame


def known_words(documents: DataFrame, text: str = "text", share: float = 0.0005) -> DataFrame:
    """(word): lower-case words of three letters or more in at least this share of the documents, and in two at least.

    Only words between spaces and punctuation count, so parts of keys are none.
    """
    found = F.regexp_extract_all(F.lower(text), F.lit(r"(?<!\S)\p{L}{3,}+(?=[\s.,;:!?)]|$)"), 0)
    counts = documents.select(F.explode(F.array_distinct(found)).alias("word")).groupBy("word").count()
    least = documents.select(F.greatest(F.lit(2), F.count("*") * share).alias("least"))
    words = counts.where(F.col("count") >= least.scalar()).select("word")
    return Scratch(documents.sparkSession, "secret-words").write("known", words)


def _with_dictionary(findings: DataFrame, words: DataFrame) -> DataFrame:
    """Add ``dictionary``, the share of each value that is known words."""
    parts = F.regexp_extract_all("value", F.lit(r"\p{Lu}?+\p{Ll}{2,}+|\p{Lu}{3,}+"), 0)
    parts = findings.select("value").distinct().select("value", F.explode(parts).alias("word"))
    known = parts.withColumn("word", F.lower("word")).join(words, "word").groupBy("value").agg(F.sum(F.length("word")).alias("known"))
    rows = join_aggregate(findings, known, ["value"], "left", "secret-words")
    return rows.withColumn("dictionary", F.coalesce(F.col("known") / F.length("value"), F.lit(0.0))).drop("known")


def with_features(findings: DataFrame) -> DataFrame:
    """Add the numbers that the forest judges to (before, name, tight, value, after, path, dictionary) rows; nulls count as empty.

    ``before`` and ``after`` are the text around a finding, of which the
    three nearest words count. ``tight`` tells whether no space parts the
    value from the sign or quote before it.
    """
    near = lambda text, pattern: F.regexp_extract(F.lower(F.coalesce(text, F.lit(""))), pattern, 0)
    before, after = near("before", r"(?:\S+\s+){0,3}\S*$"), near("after", r"^\S*(?:\s+\S+){0,3}")
    value, name, path = F.col("value"), F.lower(F.coalesce("name", F.lit(""))), F.lower(F.coalesce("path", F.lit("")))
    changes = F.length(F.regexp_replace(value, r"(?<=[a-z])(?=[^a-z])|(?<=[A-Z])(?=[^A-Za-z])|(?<=[0-9])(?=[^0-9])", "\n"))
    return findings.select(
        "*",
        F.length(value).cast("double").alias("size"),
        _share(value, "0-9").alias("digits"),
        _share(value, "A-Z").alias("upper"),
        _share(value, "a-z").alias("lower"),
        _share(value, "_+/=-").alias("other"),
        _share(value, r"^\w+/=-").alias("marks"),
        (changes / F.length(value) - 1).alias("changes"),
        (F.size(F.array_distinct(F.split(value, ""))) / F.length(value)).alias("distinct"),
        value.rlike(r"^[0-9A-Fa-f-]+$").cast("double").alias("hexadecimal"),
        value.rlike(_KEY_FORM).cast("double").alias("key_form"),
        before.rlike(r"://\S*$|\w[./]$").cast("double").alias("in_url"),
        value.rlike(_PLACEHOLDER).cast("double").alias("placeholder"),
        name.rlike(_SECRET).cast("double").alias("secret_name"),
        name.rlike(f"^({'|'.join(OTHER_NAMES)})$").cast("double").alias("other_name"),
        (name != "").cast("double").alias("assigned"),
        before.rlike(_SECRET).cast("double").alias("secret_before"),
        before.rlike(_OTHER).cast("double").alias("other_before"),
        after.rlike(_SECRET).cast("double").alias("secret_after"),
        after.rlike(_OTHER).cast("double").alias("other_after"),
        path.rlike("test|example|sample|mock|fixture").cast("double").alias("sample_path"),
    )


def starter_findings(spark: SparkSession, each: int = 300) -> DataFrame:
    """Labelled findings to begin with, made by rule from hashes of whole numbers.

    Labelled 1 are keys and passwords assigned to a secret's name, keys
    after a word such as ``Bearer``, and bare keys that no hash looks like.
    Labelled 0 are the same keys by the names of checksums, hashes and
    UUIDs with nothing around them that speaks of secrets, parts of URLs,
    long numbers, identifiers made of words, placeholders, ordinary values,
    and short passwords in tests and examples.
    """
    n = spark.range(each, numPartitions=1).select("id", F.sha1(F.col("id").cast("string")).alias("hex"))
    pick = lambda names, step=1: F.element_at(F.array(*map(F.lit, names)), (F.floor(F.col("id") / step) % len(names) + 1).cast("int"))
    base64 = F.regexp_replace(F.base64(F.unhex(F.sha2("hex", 256))), "=+$", "")
    slug = F.concat_ws("-", pick(COMMON_WORDS), pick(COMMON_WORDS[7:]), pick(COMMON_WORDS[3:]), F.col("id").cast("string"))
    digits = F.substring(F.regexp_replace(F.sha2("hex", 256), "[a-f]", ""), 1, 16)
    letters = F.regexp_replace(base64, "[^A-Za-z]", "")
    short = F.concat(letters.substr(F.lit(1), (F.col("id") % 7 + 3).cast("int")), pick(["!", "-", "$9", "#", "", "7", "@x", "42"]), F.substring("hex", 1, 3))
    word, text = pick(COMMON_WORDS, 3), F.concat_ws(" ", pick(COMMON_WORDS), pick(COMMON_WORDS[5:]), F.lit(""))
    secret, other, plain = pick(SECRET_NAMES), pick(OTHER_NAMES), pick(["note", "see", "the", "name", "title", "color", "url", "time", "x"])
    by_secret, by_other = F.concat(text, pick(["Bearer ", "token ", "password ", "api key "])), F.concat(text, other, F.lit(" "))
    none, small = F.lit(""), pick(["5", "10:30", "red", "2024-01-05", "3.5", "Smith", "12", "a/b.html", "50%"], 2)
    real, sample = pick(["", "src/app/settings.py", "web", "news", "deploy/main.yml"], 5), pick(["tests/data.py", "docs/example.md", "mock/a"], 5)
    anywhere = F.when(F.col("id") % 4 == 0, sample).otherwise(real)
    placeholder = pick(["None", "null", "${TOKEN}", "<password>", "xxxx", "****", "get_token()", "required", "true"], 2)
    made = {
        "text": text, "secret": secret, "other": other, "plain": plain, "by_secret": by_secret, "by_other": by_other, "word": word,
        "small": small, "placeholder": placeholder, "short": short, "slug": slug, "digits": digits, "letters": letters,
        "base64": F.substring(base64, F.lit(1), (F.col("id") % 26 + 18).cast("int")), "upper": F.upper("hex"), "real": real, "sample": sample, "anywhere": anywhere,
        "uuid": F.regexp_replace(F.substring("hex", 1, 32), "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"),
        "cloud": F.concat(pick(["AKIA", "ASIA"]), F.substring(F.upper(F.regexp_replace(base64, "[^A-Za-z0-9]", "")), 1, 16)),
        "site": F.concat(text, pick(["https://cdn.example.", "see http://www.example.", "https://example.com/a/b."])),
        "phrase": F.concat_ws(" ", *[pick(COMMON_WORDS, k) for k in (1, 2, 3, 5)], F.substring(letters, 1, 5)),
        "page": F.concat(pick(["com/img/", "org/", "net/static/"]), pick(COMMON_WORDS, 2), F.lit("/")),
    }
    # As columns, each is computed once and not for every kind that has it.
    n = n.select("id", "hex", *[value.alias(name) for name, value in made.items()])
    text, secret, other, plain, by_secret, by_other, word, small, placeholder, short, slug, digits, letters = map(F.col, list(made)[:13])
    real, sample, anywhere, uuid, cloud, site, page = map(F.col, ["real", "sample", "anywhere", "uuid", "cloud", "site", "page"])
    keys = [F.col("hex"), F.col("upper"), F.col("base64")]
    kinds = [(text, secret, v, anywhere, 1) for v in [*keys, letters]] + [(text, secret, short, real, 1), (text, secret, short, sample, 0)]
    kinds += [(by_secret, none, v, anywhere, 1) for v in [*keys, cloud]] + [(text, none, v, real, 1) for v in (F.col("base64"), cloud)]
    kinds += [(text, none, v, anywhere, 0) for v in (F.col("hex"), F.col("upper"), uuid)] + [(text, secret, uuid, anywhere, 1)]
    kinds += [(site, none, F.concat(page, v), anywhere, 0) for v in [*keys, uuid]] + [(by_other, none, uuid, anywhere, 0)]
    kinds += [(text, other, uuid, anywhere, 0), (site, secret, F.col("hex"), anywhere, 1), (text, secret, F.col("phrase"), real, 1)]
    kinds += [(text, other, v, anywhere, 0) for v in keys] + [(by_other, none, v, anywhere, 0) for v in keys]
    kinds += [(by_secret, plain, v, anywhere, 0) for v in (small, word, short)] + [(by_secret, none, digits, anywhere, 0)] * 2
    kinds += [(text, none, digits, anywhere, 0), (text, secret, digits, anywhere, 0), (by_other, none, digits, anywhere, 0)]
    kinds += [(text, none, slug, anywhere, 0), (text, pick(["see", "file", "token", "url"]), slug, anywhere, 0)]
    kinds += [(text, secret, placeholder, anywhere, 0)]
    kinds += [(text, name, v, anywhere, 0) for name in (plain, other) for v in (word, small, short)]
    rows = [
        F.struct(
            a.alias("before"), b.alias("name"), ((F.col("id") % 2 == 0) & (b != none)).cast("double").alias("tight"), c.alias("value"),
            text.alias("after"), d.alias("path"), F.lit(e).alias("label"),
        )
        for a, b, c, d, e in kinds
    ]
    loose = F.struct(
        text.alias("before"), secret.alias("name"), F.lit(0.0).alias("tight"), word.alias("value"),
        text.alias("after"), anywhere.alias("path"), F.lit(0).alias("label"),
    )
    return n.select(F.explode(F.array(*rows, loose)).alias("f")).select("f.*")


def train(
    labelled: DataFrame, words: DataFrame | None = None, most_rows: int = 50_000, trees: int = 20, depth: int = 8
) -> SecretModel:
    """A forest over labelled findings; of more than ``most_rows``, the first in hash order are used.

    ``words`` are known words, as from :func:`known_words`; the common ones are always among them.
    """
    common = labelled.sparkSession.createDataFrame([(w,) for w in COMMON_WORDS], "word string")
    words = common.unionByName(words).distinct() if words is not None else common
    rows = labelled.where("value <> '' AND label IS NOT NULL").orderBy(F.xxhash64("value", "name", "before", "path")).limit(most_rows)
    rows = Scratch(labelled.sparkSession, "secret-findings").write("labelled", with_features(_with_dictionary(rows, words)))
    assemble = VectorAssembler(inputCols=FEATURES, outputCol="features")
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=5, featureSubsetStrategy="onethird")
    return SecretModel(PipelineModel([assemble, forest.fit(assemble.transform(rows))]), words)


def _judged(documents: DataFrame, model: SecretModel, text: str, path: str | None) -> DataFrame:
    rest = [F.col(c) for c in documents.columns if c != text]
    where = F.col(path).cast("string") if path else F.lit("")
    rows = documents.select(F.struct(*rest).alias("document"), where.alias("path"), F.col(text).alias("text"))
    rows = rows.select(
        "document", "path", F.regexp_extract_all("text", F.lit(FINDING), 0).alias("found"), F.split("text", FINDING).alias("between")
    )

    def placed(found: Column, i: Column) -> Column:
        last = F.coalesce(F.get("found", i - 1), F.lit(""))
        before = F.concat(F.substring(last, -_AROUND, _AROUND), F.substring(F.get("between", i), -_AROUND, _AROUND))
        return F.struct(found.alias("found"), before.alias("before"), F.substring(F.get("between", i + 1), 1, _AROUND).alias("after"))

    rows = rows.select("document", "path", F.explode(F.transform("found", placed)).alias("f")).select("document", "path", "f.*")
    login = F.regexp_extract("found", r"^[A-Za-z][\w.+-]*+://[^\s/:@?#]*+:", 0)
    rows = rows.withColumn("head", F.when(login != "", login).otherwise(F.regexp_extract("found", f"^{_HEAD}", 0)))
    rows = rows.withColumn("name", F.when(login != "", "password").otherwise(F.regexp_extract("found", f"^{_HEAD}", 1)))
    value = F.regexp_replace(F.expr("substring(found, length(head) + 1)"), r"[,;.)\]}>\"'\\]++$", "")
    rows = rows.withColumn("value", value).where("value <> ''").withColumn("tight", F.col("head").rlike(r"\S$").cast("double"))
    rows = Scratch(documents.sparkSession, "secrets").write("findings", rows)
    return model.forest.transform(with_features(_with_dictionary(rows, model.words))).withColumn("probability", vector_to_array("probability")[1])


def scan(documents: DataFrame, model: SecretModel, text: str = "text", path: str | None = "source") -> DataFrame:
    """Each finding with the columns of its document but for the text, and ``name``, ``value``, ``probability``, ``secret``.

    Texts are searched whole; a null text has no findings. A value that
    occurs several times in a text is found each time. A document's
    columns come in the struct ``document``, so they can't clash.
    """
    judged = _judged(documents, model, text, path)
    return judged.select("document", "name", "value", "probability", (F.col("probability") >= 0.5).alias("secret"))


def redact(
    documents: DataFrame, model: SecretModel, text: str = "text", mark: str = "[secret]", path: str | None = None
) -> DataFrame:
    """``documents`` with every secret replaced by ``mark``, all rows and columns kept.

    A secret of 16 characters or more is replaced wherever its text has
    it, a shorter one only after its name, as it may be part of other
    words. Only texts with findings take part in a join; a text and its
    copies under one path are one there, known by their hash.
    """
    suspect = F.coalesce(F.col(text).rlike(FINDING), F.lit(False))
    some, where = documents.where(suspect), F.col(path).cast("string") if path else F.lit("")
    keyed = some.select(F.xxhash64(text, where).alias("key"), where.alias("path"), F.col(text).alias("text"))
    secrets = _judged(keyed, model, "text", "path").where("probability >= 0.5")
    head = F.when(F.length("value") < 16, F.col("head")).otherwise("")
    change = F.struct((-F.length("value")).alias("order"), F.concat(head, "value").alias("old"), F.concat(head, F.lit(mark)).alias("new"))
    secrets = secrets.select("document.key", change.alias("change")).distinct()
    secrets = secrets.groupBy("key").agg(F.array_sort(F.collect_list("change")).alias("changes"))
    secrets = Scratch(documents.sparkSession, "secrets").write("changes", secrets)
    rows = some.select(F.struct("*").alias("row"), F.xxhash64(text, where).alias("key")).join(secrets, "key", "left")
    clean = F.aggregate("changes", F.col("row")[text], lambda t, c: F.replace(t, c["old"], c["new"]))
    clean = F.coalesce(clean, F.col("row")[text])
    rows = rows.select(*[clean.alias(c) if c == text else F.col("row")[c].alias(c) for c in documents.columns])
    return documents.where(~suspect).unionByName(rows)
