"""Secret scanning with a random forest that removes false positives.

Long strings in words with digits are candidates, and so is whatever follows a
credential's name and = or :, or stands as the password in an address. A forest trained on labelled findings
tells credentials from other strings by the candidate's length, how often it
changes between kinds of characters, how much of it is dictionary words, whether
it looks like a path or address, and the words beside it. The fitted trees are
turned into a column expression, so a scan reads each text once and moves no
rows between machines. Strings in the fixed forms of public services, and whole private
key blocks, are secrets whatever the forest says.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinistar.llm.tables import let
from clinistar.session import stored

LEAST_LENGTH = 12
MASK = "[SECRET]"
# Names that stand beside credentials.
KEY_NAMES = "pass|passwd|password|pwd|secret|token|api[_-]?key|apikey|access[_-]?key|auth|bearer|credential|private"
# Fixed beginnings of credentials that public services issue.
KNOWN_FORMS = "^(AKIA[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{36}|xox[abprs]-[A-Za-z0-9-]{10,}|AIza[A-Za-z0-9_-]{35})[.,;:!?]*$"
# A private key in its usual block of lines.
KEY_BLOCK = "(?s)-----BEGIN [A-Z ]*PRIVATE KEY-----.*?-----END [A-Z ]*PRIVATE KEY-----"
FEATURES = ("length", "changes", "digits", "capitals", "distinct", "dictionary", "path", "address", "key_name", "assigned", "given", "known_words")
_NAME = f"(?:{KEY_NAMES})(?:[_-]?(?:key|value))?[0-9]*[\"'\\]\\\\]*"
# A credential's name with = or :, or an address up to its password.
_GIVEN = f"(?:{_NAME}[=:]+>?|://[^/:@]*:(?![0-9]*(?:/|$)))"
_RUN = "A-Za-z0-9_+/.~@-"
_PAIR = "[\"']?[&;,][\"']?[A-Za-z0-9_.-]+[\"']?[=:]"
# In this order: the password in an address; a quoted value; a value up to the next name or the word's end; a long string.
_CANDIDATE = (
    "(?is)://[^/:@]*:[^/]+(?=@)"
    f"|{_NAME}[=:]+>?(?:\\\\?\"(?![\"\\\\]).+?(?=\\\\?\"|\\z)|'(?!').+?(?='|\\z)|(?![\"'\\\\]).+?(?=[\"',;]{{0,9}}\\z|{_PAIR}))"
    f"|(?<![{_RUN}])(?![{_RUN}]*{_NAME}[=:])[{_RUN}]{{{LEAST_LENGTH},}}+=*"
)
_MAIL = "^[A-Za-z0-9_.+-]+@[A-Za-z0-9-]+([.][A-Za-z0-9-]+)+$"


def _candidates(docs: DataFrame, text_col: str) -> DataFrame:
    """Append ``_found``: each candidate's word number, value, the value with the name it is given to, and its neighbours."""

    def found(words: Column) -> Column:
        near = lambda i, n: F.coalesce(F.get(words, i + n), F.lit(""))
        ends = lambda word: word.endswith("=") | word.endswith(":") | word.endswith(">")
        opens = lambda i: near(i, 0).startswith("=") | near(i, 0).startswith(":")

        def lead(i: Column) -> Column:
            """The name that the words before give to this one, as in ``password = x``."""
            name = F.regexp_extract(F.concat_ws(" ", near(i, -2), near(i, -1)), f"(?i)({_NAME}) ?[=:]+>?$", 1)
            open_name = F.regexp_extract(near(i, -1), f"(?i){_NAME}$", 0)
            return F.when(ends(near(i, -1)) & (name != ""), F.concat(name, F.lit("="))).when(opens(i), open_name).otherwise("")

        def parts(i: Column) -> Column:
            matches = F.regexp_extract_all(F.concat(lead(i), near(i, 0)), F.lit(_CANDIDATE), F.lit(0))
            one = lambda m: F.struct(
                i.alias("word"),
                F.regexp_replace(m, f"(?i)^(?:{_NAME}[=:]+>?\\\\?[\"']?|://[^/:@]*:)", "").alias("value"),
                m.alias("whole"),
                F.concat_ws(" ", near(i, -2), near(i, -1)).alias("before"),
                near(i, 1).alias("after"),
            )
            return F.transform(matches, one)

        long_ = lambda i: (F.length(near(i, 0)) >= LEAST_LENGTH) & near(i, 0).rlike("[0-9]")
        assigned = lambda i: near(i, 0).contains("=") | near(i, 0).contains(":") | ends(near(i, -1))
        places = F.filter(F.sequence(F.lit(0), F.size(words) - 1), lambda i: (near(i, 0) != "") & (long_(i) | assigned(i)))
        return F.filter(F.flatten(F.transform(places, parts)), lambda c: c.value != "")

    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.withColumn("_found", let(F.split(text, "[ \\t-\\r]+"), found))


def _one_per_row(rows: DataFrame, *ids: str) -> DataFrame:
    """A row for each entry of ``_found``.

    The outer form keeps Spark from working out the array a second time, only
    to test whether it is empty.
    """
    return rows.select(*ids, F.inline_outer("_found")).where(F.col("word").isNotNull())


def _features(c: Column, dictionary: list[str]) -> Column:
    """The numbers the forest sees for one candidate, in the order of :data:`FEATURES`."""
    value, size = c.value, F.length(c.value).cast("double")
    count = lambda pattern: F.regexp_count(value, F.lit(pattern)).cast("double")
    flag = lambda condition: condition.cast("double")
    name = F.lower(F.concat_ws(" ", c.before, c.whole))
    known = F.array_intersect(F.split(F.lower(value), "[^a-z]+"), F.array(*map(F.lit, dictionary)).cast("array<string>"))
    beside = F.array_intersect(F.split(F.lower(F.concat_ws(" ", c.before, c.after)), "[^\\p{L}]+"), F.array(*map(F.lit, dictionary)).cast("array<string>"))
    return F.array(
        size,
        (count("(?<=[0-9])[A-Za-z]") + count("(?<=[A-Za-z])[0-9]") + count("(?<=[a-z])[A-Z]")) / size,
        count("[0-9]") / size,
        count("[A-Z]") / size,
        F.size(F.array_distinct(F.split(value, ""))) / size,
        F.length(F.array_join(known, "")) / size,
        flag(value.rlike("[a-z]/[a-z]|[.](com|org|net|html?|txt|py)")),
        flag(value.rlike(_MAIL)),
        flag(name.rlike(KEY_NAMES)),
        flag(F.concat_ws(" ", c.before, c.whole).rlike("[=:]")),
        flag(c.whole.rlike(f"(?i){_GIVEN}")),
        F.size(beside).cast("double"),
    )


def rule_labels(findings: DataFrame) -> DataFrame:
    """Label the findings that a strict rule decides; leave out the others.

    Credentials: known service formats, and mixed strings given to a
    credential's name. Others: mail addresses, plain numbers, plain words, and
    strings far from any such name.
    """
    name = F.lower(F.concat_ws(" ", "before", "whole"))
    mixed = F.col("value").rlike("[0-9]") & F.col("value").rlike("[A-Za-z]") & ~F.col("value").rlike(f"{_MAIL}|^[a-z]+://|^[^@]*[.](com|org|net)")
    given = F.col("whole").rlike(f"(?i){_GIVEN}")
    secret = F.col("value").rlike(KNOWN_FORMS) | (given & mixed)
    other = F.col("value").rlike(f"{_MAIL}|^[0-9./-]+$|^[A-Za-z]?[a-z]*[.!?)]*$") | ~(given | name.rlike(KEY_NAMES))
    return findings.withColumn("label", F.when(secret, 1.0).when(other, 0.0)).where("label is not null")


def _expression(lines: list[str], features: Column) -> Column:
    """A fitted tree, given as its printed form, as nested conditions."""
    line = lines.pop(0).strip()
    if line.startswith("Predict"):
        return F.lit(float(line.split(":")[1]))
    feature, bound = re.search(r"feature (\d+) <= ([-\d.E]+)", line).groups()
    yes = _expression(lines, features)
    lines.pop(0)
    return F.when(features[int(feature)] <= float(bound), yes).otherwise(_expression(lines, features))


@dataclass
class SecretScanner:
    """A fitted forest and the dictionary its features use."""

    trees: list[str]
    dictionary: list[str]

    def _scored(self, docs: DataFrame, text_col: str) -> DataFrame:
        """Append ``_found`` with a ``score`` for each candidate: the share of trees that call it a secret."""
        fields = ("word", "value", "before", "after")
        keep = lambda c: [c[f].alias(f) for f in fields]
        share = lambda c: sum((_expression(t.split("\n")[1:], c.features) for t in self.trees), F.lit(0.0)) / max(1, len(self.trees))
        votes = lambda c: F.when(c.value.rlike(KNOWN_FORMS), 1.0).otherwise(share(c))
        rows = _candidates(docs, text_col)
        rows = rows.withColumn("_found", F.transform("_found", lambda c: F.struct(*keep(c), _features(c, self.dictionary).alias("features"))))
        return rows.withColumn("_found", F.transform("_found", lambda c: F.struct(*keep(c), votes(c).alias("score"))))

    def findings(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """One row per candidate: id, ``word`` number, ``value``, ``before``, ``after``, ``score``, ``is_secret``."""
        rows = self._scored(docs.select(id_col, text_col), text_col)
        return _one_per_row(rows, id_col).withColumn("is_secret", F.col("score") >= 0.5)

    def redact(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """The same rows and columns with every secret in the text replaced by a mask; null texts stay null.

        Private key blocks are masked whole, and so is a quoted value with blanks that begins with a secret.
        """
        secrets = F.transform(F.filter("_found", lambda c: c.score >= 0.5), lambda c: F.struct(F.length(c.value).alias("size"), c.value.alias("value")))
        # Longest first, so that no secret is cut by a shorter one; short ones only where they stand alone.
        secrets = F.sort_array(F.array_distinct(secrets), asc=False)
        alone = lambda value: F.concat(F.lit("(?<![A-Za-z0-9])\\Q"), F.replace(value, F.lit("\\E"), F.lit("\\E\\\\E\\Q")), F.lit("\\E(?![A-Za-z0-9])"))
        mask = lambda text, c: F.when(c.size >= LEAST_LENGTH, F.replace(text, c.value, F.lit(MASK))).otherwise(F.regexp_replace(text, alone(c.value), F.lit(MASK)))
        # The other columns travel in one, so that none of them can clash with the scanner's own.
        rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"), F.regexp_replace(text_col, KEY_BLOCK, MASK).alias("_text"))
        clean = F.aggregate(secrets, F.col("_text"), mask)
        quoted = "([=:]>?[ \\t]*)([\"'])" + re.escape(MASK) + "[ \\t][^\"'\\r\\n]*\\2"
        clean = F.when(clean.contains(MASK), F.regexp_replace(clean, quoted, f"$1$2{MASK}$2")).otherwise(clean)
        columns = [clean.alias(c) if c == text_col else F.col("_row")[c].alias(c) for c in docs.columns]
        return self._scored(rows, "_text").select(*columns)


def fit_scanner(
    docs: DataFrame,
    labelled: DataFrame | None = None,
    text_col: str = "text",
    max_findings: int = 20_000,
    dictionary_size: int = 400,
    trees: int = 15,
) -> SecretScanner:
    """Train the forest on labelled findings.

    ``labelled`` has ``value``, ``whole`` (the word that holds it), ``before``,
    ``after`` and ``label`` (1 for a secret). Without it, the findings of all texts
    are labelled by :func:`rule_labels`. The forest learns from up to
    ``max_findings`` different findings of each label, chosen by a hash; those of
    the rarer label are repeated until both weigh about the same, so a few
    credentials in a large corpus are enough. The dictionary is the most frequent
    words of all texts. Without findings of both labels nothing is
    called a secret.
    """
    words = docs.select(F.explode(F.split(F.lower(text_col), "[^\\p{L}]+")).alias("w")).where(F.length("w") >= 3)
    common = words.groupBy("w").count().orderBy(F.desc("count"), "w").limit(dictionary_size).collect()
    dictionary = [r.w for r in common]
    if labelled is None:
        labelled = rule_labels(_one_per_row(_candidates(docs.select(F.col(text_col).alias("_text")), "_text")))
    fields = ("value", "whole", "before", "after")
    labelled = stored(labelled.select("label", *fields).distinct(), "labelled_findings")
    counts = {r.label: r["count"] for r in labelled.groupBy("label").count().collect()}
    if len(counts) < 2:
        return SecretScanner([], dictionary)
    taken = {label: min(n, max_findings) for label, n in counts.items()}
    place = F.pmod(F.xxhash64(*fields, F.lit(11)), F.lit(1 << 30))
    parts = [
        labelled.where((F.col("label") == label) & (place < math.ceil(taken[label] / n * (1 << 30))))
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.lit(max(1, max(taken.values()) // taken[label])))))
        for label, n in counts.items()
    ]
    rows = reduce(DataFrame.unionByName, parts)
    rows = stored(rows.select("label", array_to_vector(_features(F.struct(*fields), dictionary)).alias("features")), "training_findings")
    forest = RandomForestClassifier(numTrees=trees, maxDepth=5, seed=4, featureSubsetStrategy="sqrt").fit(rows.coalesce(4))
    return SecretScanner([t.toDebugString for t in forest.trees], dictionary)
