"""Secrets in text, found through a trigram index of the documents."""

from __future__ import annotations

from dataclasses import dataclass
from re import _constants as op  # the standard library's own reading of a pattern
from re import _parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatrack.llm.common import documents, pin


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret. A match counts if ``group`` has ``least`` characters or more.

    ``pattern`` must mean the same in Java and Python. It should match greedily.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = (
    SecretRule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)
#: Kinds with a fixed, public prefix.
MORE_RULES = (
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("private_key", r"-----BEGIN (RSA |EC |DSA |OPENSSH |PGP )?PRIVATE KEY( BLOCK)?-----"),
)
RULES = BASE_RULES + MORE_RULES

SPANS = "array<struct<start:int,rank:int,kind:string,end:int>>"

#: Strings one part of a pattern may stand for before it counts as free text.
SPELLINGS = 64

#: Matches gathered in one array before the next is begun.
GATHERED = 256


def _spellings(part: tuple) -> set[str] | None:
    """Every lower-case string that a part of a pattern matches, or None if they are too many."""
    kind, value = part
    if kind is op.LITERAL:
        return {chr(value).lower()}
    if kind is op.IN and all(k is op.LITERAL for k, _ in value):
        return {chr(v).lower() for _, v in value}
    if kind is op.SUBPATTERN:
        return _joined(value[-1])
    if kind is op.BRANCH:
        options = [_joined(branch) for branch in value[1]]
        return None if None in options else set().union(*options)
    if kind is op.MAX_REPEAT and value[1] == 1:
        inner = _joined(value[2])
        return None if inner is None else inner | ({""} if value[0] == 0 else set())
    return None


def _joined(parts) -> set[str] | None:
    whole = {""}
    for part in parts:
        more = _spellings(part)
        if more is None or len(whole) * len(more) > SPELLINGS:
            return None
        whole = {a + b for a in whole for b in more}
    return whole


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Trigrams that text matching a pattern must hold: all of at least one of these sets.

    Trigrams are lower-case, and so must the text be that is asked for them. An empty
    list means that the pattern demands none, so every text has to be searched.
    """
    best: list[frozenset[str]] = []
    run = {""}
    for part in [*_parser.parse(pattern), None]:
        more = None if part is None else _spellings(part)
        if more is not None and len(run) * len(more) <= SPELLINGS:
            run = {a + b for a in run for b in more}
            continue
        clauses = {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in run}
        if all(clauses) and min(map(len, clauses)) > min(map(len, best), default=0):
            best = sorted(clauses, key=sorted)
        run = {""} if more is None else more
    return best


def matches(text: Column, rule: SecretRule, rank: int = 0) -> Column:
    """Leftmost, non-overlapping matches as an array of (start, rank, kind, end).

    Offsets count code points and ``end`` is exclusive. The text between matches gives
    the positions, which Spark's pattern functions do not return.
    """
    pattern = F.lit(rule.pattern)
    pieces = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("before"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("hit"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("part"),
    )
    none = F.expr(f"array() :: {SPANS}")
    start = lambda seen, piece: seen["at"] + F.length(piece["before"])
    end = lambda seen, piece: start(seen, piece) + F.coalesce(F.length(piece["hit"]), F.lit(0))
    found = lambda seen, piece: F.array(
        F.struct(start(seen, piece).alias("start"), F.lit(rank).alias("rank"), F.lit(rule.kind).alias("kind"), end(seen, piece).alias("end"))
    )
    full = lambda seen: F.size(seen["last"]) >= GATHERED
    walk = F.aggregate(
        pieces,
        F.struct(F.lit(0).alias("at"), none.alias("last"), F.expr(f"array() :: array<{SPANS}>").alias("before")),
        lambda seen, piece: F.struct(
            end(seen, piece).alias("at"),
            F.when(F.length(piece["part"]) >= rule.least, F.concat(F.when(full(seen), none).otherwise(seen["last"]), found(seen, piece)))
            .otherwise(F.when(full(seen), none).otherwise(seen["last"]))
            .alias("last"),
            F.when(full(seen), F.concat(seen["before"], F.array(seen["last"]))).otherwise(seen["before"]).alias("before"),
        ),
        lambda seen: F.concat(F.flatten(seen["before"]), seen["last"]),
    )
    return F.when(text.rlike(rule.pattern), walk).otherwise(none)


def trigram_postings(texts: DataFrame, trigrams: list[str]) -> DataFrame:
    """Inverted index: one row (trigram, text_key) for each of ``trigrams`` that a text holds."""
    low = texts.select("text_key", F.lower("text").alias("low"))
    held = F.array_compact(F.array(*[F.when(F.contains("low", F.lit(t)), F.lit(t)) for t in trigrams]))
    return low.select("text_key", F.explode(held).alias("trigram")).distinct()


def candidates(postings: DataFrame, queries: dict[int, list[frozenset[str]]]) -> DataFrame:
    """Texts whose postings meet a rule's trigram query, as (text_key, rules)."""
    wanted = [(r, c, t, len(clause)) for r, clauses in queries.items() for c, clause in enumerate(clauses) for t in sorted(clause)]
    clauses = postings.sparkSession.createDataFrame(wanted, "rule int, clause int, trigram string, size int")
    met = postings.join(F.broadcast(clauses), "trigram").groupBy("text_key", "rule", "clause", "size").agg(F.count("*").alias("n"))
    return met.where("n = size").groupBy("text_key").agg(F.collect_set("rule").alias("rules"))


def find_secrets(docs: DataFrame, text_col: str = "text", rules: tuple[SecretRule, ...] = RULES, name: str = "secrets") -> DataFrame:
    """Add column ``name``: all matches of all rules, by start and then by the order of the rules.

    Rules whose pattern demands trigrams are tried only on texts that the index names for
    them; the others search every text. Equal texts share their index entries, known by
    SHA-256, and are searched once. NULL counts as empty text. A column called ``name`` is
    replaced.
    """
    queries = {i: trigram_query(rule.pattern) for i, rule in enumerate(rules)}
    indexed = {i: q for i, q in queries.items() if q}
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.sha2(text, 256).alias("text_key"), text.alias("text"))
    named = pin(candidates(trigram_postings(texts, sorted({t for q in indexed.values() for c in q for t in c})), indexed))

    tried = [F.when(F.array_contains("rules", i), matches(F.col("text"), rules[i], i)) for i in indexed]
    distinct = texts.groupBy("text_key").agg(F.any_value("text").alias("text"))
    verified = distinct.join(named, "text_key").select(F.col("text_key").alias("_key"), F.flatten(F.array_compact(F.array(*tried))).alias("_named"))
    verified = pin(verified.where(F.size("_named") > 0))

    searched = F.concat(F.expr(f"array() :: {SPANS}"), *[matches(text, rules[i], i) for i in queries if i not in indexed])
    whole = docs.withColumns({"_key": F.sha2(text, 256), "_searched": searched}).join(verified, "_key", "left")
    both = F.array_sort(F.concat("_searched", F.coalesce("_named", F.expr(f"array() :: {SPANS}"))))
    return whole.withColumn(name, both).drop("_key", "_searched", "_named")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _of_kind(kind: str) -> Column:
    return F.filter("secrets", lambda s: s["kind"] == kind)


def without_secrets(docs: DataFrame, text_col: str = "text", rules: tuple[SecretRule, ...] = RULES, mark: str = "[secret]") -> DataFrame:
    """Replace every secret in the text by ``mark``; rows, columns and their order stay.

    Overlapping secrets are replaced together. NULL stays NULL.
    """
    text = F.col(text_col)
    clean = F.aggregate(
        "_secrets",
        F.struct(F.lit(0).alias("at"), F.lit("").alias("kept")),
        lambda done, s: F.struct(
            F.greatest(done["at"], s["end"]).alias("at"),
            F.when(s["start"] < done["at"], done["kept"])
            .otherwise(F.concat(done["kept"], F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.lit(mark)))
            .alias("kept"),
        ),
        lambda done: F.concat(done["kept"], F.substring(text, done["at"] + 1, F.length(text))),
    )
    found = find_secrets(docs, text_col, rules, "_secrets")
    return found.withColumn(text_col, F.when(F.size("_secrets") > 0, clean).otherwise(text)).select(*docs.columns)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts of the base kinds, a digest of their spans, and all spans."""
    found = find_secrets(documents(spark, data_dir).select("doc_id", "text"))
    base = F.filter("secrets", lambda s: s["rank"] < len(BASE_RULES))
    counts = [F.size(_of_kind(r.kind)).cast("long").alias(f"n_{r.kind}") for r in BASE_RULES]
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"))
