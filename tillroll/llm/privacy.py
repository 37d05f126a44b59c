"""Information-theoretic removal of personal data.

Addresses and numbers are found by their form. That alone is not enough: a name or a
nickname that the corpus keeps putting beside one mail address gives its owner away
even where the address is hidden. How much a term reveals is measured in the corpus
itself: the information that seeing the term gives about an entity, as a share of all
the information the entity's identity holds. Terms beyond a threshold are generalised
wherever they occur.

All of it is expressed with SQL functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import broadcast_if_small, cut_lineage, free_name

#: Words before and after a mention that count as its surroundings.
CONTEXT_WORDS = 5
#: Share of an entity's information that a term may reveal.
DISCLOSURE = 0.95
#: Different texts in which a term must stand beside an entity before it counts.
LEAST_CONTEXTS = 3
KINDS = ("email", "ip", "card", "phone")
TERM = "term"

_LOCAL = "[A-Za-z0-9._%+-]"
# Runs are matched whole, from their first character: starting again inside one can't
# succeed where the run failed, and would take quadratic time on long ones.
_PATTERNS = {
    "email": rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What a text must hold before its kind is searched for.
_HINTS = {"email": "@", "ip": ".", "card": None, "phone": "+"}
_SPAN = "array<struct<kind:string,start:int,end:int,value:string,before:string,after:string>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the weighted digit sum, every second one from the right doubled, ends in 0."""

    def weigh(d: Column, i: Column) -> Column:
        n = d.cast("int") * (i % 2 + 1)
        return F.when(n > 9, n - 9).otherwise(n)

    return F.aggregate(F.transform(F.split(F.reverse(digits), "(?!^)(?!$)"), weigh), F.lit(0), lambda a, x: a + x) % 10 == 0


def _is_valid(kind: str) -> Callable[[Column], Column]:
    part = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return {
        "email": lambda v: F.lit(True),
        "ip": lambda v: v.rlike(rf"^{part}(?:\.{part}){{3}}$"),
        "card": lambda v: F.when(F.length(_digits(v)).between(16, 19), _luhn(_digits(v))).otherwise(False),
        "phone": lambda v: F.length(_digits(v)).between(8, 15),
    }[kind]


def _matches(text: Column, pattern: Column, kind: str) -> Column:
    """Every match of ``pattern`` with its place in code points and all text up to the matches beside it."""
    gaps, hits = F.split(text, pattern, -1), F.regexp_extract_all(text, pattern, F.lit(0))
    pairs = F.zip_with(hits, F.slice(gaps, 2, F.greatest(F.size(hits), F.lit(1))), lambda hit, after: F.struct(hit.alias("hit"), after.alias("after")))
    rows = F.zip_with(pairs, F.slice(gaps, 1, F.greatest(F.size(hits), F.lit(1))), lambda p, gap: F.struct(p["hit"].alias("hit"), p["after"].alias("after"), gap.alias("gap")))

    def step(done: Column, x: Column) -> Column:
        start = done["at"] + F.length(x["gap"])
        end = start + F.length(x["hit"])
        span = F.struct(
            F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), x["hit"].alias("value"), x["gap"].alias("before"), x["after"].alias("after")
        )
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    none = F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("spans"))
    return F.aggregate(F.filter(rows, lambda r: r["hit"].isNotNull()), none, step, lambda done: done["spans"])


def _mentions_of(text: Column, kind: str) -> Column:
    pattern, hint, valid = _PATTERNS[kind], _HINTS[kind], _is_valid(kind)
    likely = text.rlike(pattern) if hint is None else text.contains(hint) & text.rlike(pattern)
    return F.when(likely, F.filter(_matches(text, F.lit(pattern), kind), lambda s: valid(s["value"]))).otherwise(F.array().cast(_SPAN))


def _mentions(text: Column) -> Column:
    """The valid matches of all :data:`KINDS`, by kind and then by place."""
    return F.concat(*(_mentions_of(text, kind) for kind in KINDS))


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}]+"), lambda w: F.length(w) > 0)


def _first_words(words: Column) -> Column:
    """The first :data:`CONTEXT_WORDS` words, and as many of three letters or more, so that short ones displace none."""
    return F.concat(F.slice(words, 1, CONTEXT_WORDS), F.slice(F.filter(words, lambda w: F.length(w) > 2), 1, CONTEXT_WORDS))


def revealing_terms(found: DataFrame, disclosure: float = DISCLOSURE, least_contexts: int = LEAST_CONTEXTS) -> DataFrame:
    """Terms that give an entity away, from ``found`` (text, mentions) over the whole corpus.

    With ``p(t)``, ``p(e)`` and ``p(t, e)`` the shares of texts that hold a term, an entity
    and both side by side, the term reveals ``log(p(t, e) / (p(t) p(e))) / -log(p(e))`` of the
    entity: 1 if it never stands elsewhere. Equal texts count once for all three, while a
    passage that different texts share, such as a signature, counts once for each. Copies do
    count among all texts, which can only raise what a term reveals.
    """
    texts = found.select(F.xxhash64("text").alias("digest"), "text", "mentions")
    near = texts.select("digest", F.explode("mentions").alias("m")).select(
        "digest",
        F.lower("m.value").alias("entity"),
        F.array_distinct(F.concat(_first_words(F.reverse(_words(F.col("m.before")))), _first_words(_words(F.col("m.after"))))).alias("words"),
    )
    near = cut_lineage(near.distinct())
    total = found.count()

    def revealed(n_term: Column) -> Column:
        share, given = F.col("n_entity") / total, F.least(F.col("n_both") / n_term, F.lit(1.0))
        return F.when(share < 1, F.log(given / share) / -F.log(share)).otherwise(0.0)

    entities = near.select("digest", "entity").distinct().groupBy("entity").agg(F.count(F.lit(1)).alias("n_entity"))
    words = near.select("digest", "entity", F.explode("words").alias("term")).distinct()
    beside = words.select("digest", "term").distinct().groupBy("term").agg(F.count(F.lit(1)).alias("n_beside"))
    pairs = words.groupBy("entity", "term").agg(F.count(F.lit(1)).alias("n_both")).filter(F.col("n_both") >= least_contexts)
    # A term beside many entities reveals none of them, however rare it is elsewhere.
    pairs = cut_lineage(pairs.join(entities, "entity").join(beside, "term").filter(revealed(F.col("n_beside")) >= disclosure))
    candidates = cut_lineage(pairs.select("term").distinct())
    spoken = texts.select("digest", F.explode(F.array_distinct(_words(F.col("text")))).alias("term"))
    terms = spoken.join(broadcast_if_small(candidates), "term", "left_semi").distinct().groupBy("term").agg(F.count(F.lit(1)).alias("n_texts"))
    return pairs.join(terms, "term").filter(revealed(F.greatest("n_texts", "n_beside")) >= disclosure).select("term").distinct()


def _place(span: Column) -> Column:
    return F.struct(span["kind"].alias("kind"), span["start"].alias("start"), span["end"].alias("end"))


def find_personal_data(docs: DataFrame, disclosure: float = DISCLOSURE, least_contexts: int = LEAST_CONTEXTS) -> DataFrame:
    """``docs`` with a last column ``spans``: kind, start, end (code points, end exclusive) of all personal data.

    Spans are listed by kind, then by place. Those found by form stay as they are; terms
    that :func:`revealing_terms` names follow, unless they lie inside one. Null and empty
    texts have none; a column ``spans`` that ``docs`` already has is replaced.
    """
    text, mentions, hidden, key = (free_name(docs, n) for n in ("_text", "_mentions", "_terms", "_digest"))
    whole = F.coalesce(F.col("text"), F.lit(""))
    corpus = docs.select(whole.alias("text"), _mentions(whole).alias("mentions"))
    terms = cut_lineage(revealing_terms(corpus, disclosure, least_contexts))
    spans = F.col(mentions)
    rows = docs.withColumns({text: whole, mentions: F.transform(_mentions(whole), _place)})
    if terms.isEmpty():
        return rows.withColumn("spans", spans).drop(text, mentions)
    held = docs.select(F.md5(whole).alias(key), F.explode(F.array_distinct(_words(whole))).alias("term")).join(broadcast_if_small(terms), "term")
    held = cut_lineage(held.groupBy(key).agg(F.array_sort(F.collect_set("term")).alias(hidden)))
    pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join(hidden, "|"), F.lit(r")(?!\p{L})"))
    free = F.filter(
        _matches(F.col(text), pattern, TERM), lambda t: ~F.exists(mentions, lambda m: (m["start"] < t["end"]) & (t["start"] < m["end"]))
    )
    added = F.when(F.col(hidden).isNotNull(), F.transform(free, _place))
    joined = rows.withColumn(key, F.md5(F.col(text))).join(broadcast_if_small(held, F.size(hidden)), key, "left")
    return joined.withColumn("spans", F.concat(spans, F.coalesce(added, F.array().cast("array<struct<kind:string,start:int,end:int>>")))).select(
        *(c for c in docs.columns if c.lower() != "spans"), "spans"
    )


def describe_spans(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def hide_personal_data(docs: DataFrame, disclosure: float = DISCLOSURE) -> DataFrame:
    """``docs`` with every span of personal data in ``text`` replaced by its kind, as in ``[EMAIL]``.

    Overlapping spans become one label. Null texts stay null.
    """
    name = free_name(docs, "_spans")
    found = find_personal_data(docs.withColumnRenamed("spans", name), disclosure)
    in_order = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def step(done: Column, s: Column) -> Column:
        kept = F.substring(F.col("text"), done["at"] + 1, s["start"] - done["at"])
        label = F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))
        out = F.when(s["start"] < done["at"], done["out"]).otherwise(F.concat(done["out"], kept, label))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), out.alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    clean = F.aggregate(in_order, start, step, lambda done: F.concat(done["out"], F.substring(F.col("text"), done["at"] + 1, F.lit(2**31 - 1))))
    hidden = found.withColumn("text", F.when(F.size("spans") > 0, clean).otherwise(F.col("text"))).drop("spans")
    return hidden.withColumnRenamed(name, "spans").select(*docs.columns)
