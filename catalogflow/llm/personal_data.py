"""Personal data in texts: fixed forms, and what stands in the same contexts.

Email addresses, IP addresses, card and phone numbers have forms that a pattern
can state. They are the seeds: the word before a seed is a lexical pattern, and
patterns and the tokens they introduce form a graph. Scores flow along it in
rounds. A pattern is as good as the share of known entities among its tokens,
and a token as good as its patterns. Tokens that only good patterns introduce
are reported as well if they look like the kind that those patterns introduce,
such as a phone number without its country or an address with [at] in it.

All of it is built-in Spark expressions. Texts are read once; what follows works
on the short table of matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from catalogflow.config import materialize

# Possessive quantifiers and the looks behind change no match. They keep long
# runs of letters or digits from being tried again from each of their signs.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
HINTS = {"email": "@", "phone": "+"}  # signs without which a kind can't occur
AT = r"(?:@|[\[({<][aA][tT][\])}>])"
# A word with a digit or an at sign; numbers run on over blanks between groups of digits.
TOKEN = rf"(?<!\S)(?:[^\s0-9@]*+[0-9@]|\S*?{AT})\S*+(?:(?<=[0-9)])\h{{1,3}}+\(?[0-9][^\s\p{{L}}@]*+(?!\S)){{0,7}}+"
PART = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

ROUNDS = 3
PATTERN_SCORE = 0.8  # share of known entities that a trusted pattern introduces
PATTERN_SUPPORT = 5  # different entities that it must introduce
SMOOTHING = 1.0
DIGITS = 3  # fewer are a count or a place in a list


def _valid(kind: Column, text: Column) -> Column:
    """What a match must meet besides its form."""
    digits = F.regexp_replace(text, "[^0-9]", "")
    n = F.length(digits)
    return (
        F.when(kind == "ip", text.rlike(rf"^{PART}(?:\.{PART}){{3}}$"))
        .when(kind == "card", n.between(14, 19) & F.call_function("luhn_check", digits))
        .when(kind == "phone", n.between(10, 15))
        .otherwise(True)
    )


def _resembles(kind: Column, text: Column) -> Column:
    """Whether a token looks like the kind, in whatever way it is written."""
    digits, letters = (F.length(F.regexp_replace(text, signs, "")) for signs in ("[^0-9]", r"[^\p{L}]"))
    number = (digits >= DIGITS) & (digits > letters)
    return (
        F.when(kind == "email", text.rlike(rf"[\p{{L}}0-9]\S*?{AT}\S*[\p{{L}}0-9]"))
        .when(kind == "ip", number | text.rlike("[0-9A-Fa-f]*:[0-9A-Fa-f]*:[0-9A-Fa-f]"))
        .otherwise(number)
    )


def _matches(text: Column, pattern: str, hint: str | None) -> Column:
    """Matches in order, each with the length of the text since the last one and its last word."""
    between = F.transform(
        F.split(text, pattern, -1),
        lambda x: F.struct(F.length(x).alias("gap"), F.substring_index(F.rtrim(F.translate(x, "\n\t\r", "   ")), " ", -1).alias("before")),
    )
    found = F.arrays_zip(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("text"), between.alias("between"))
    needed = text.contains(hint) if hint else text.rlike(rf"[0-9]|{AT}")
    return F.when(needed, F.filter(found, lambda x: x["text"].isNotNull()))


def _spans(matches: DataFrame) -> DataFrame:
    """Start and end of each match in code points, from the lengths before it."""
    before = Window.partitionBy("row", "kind").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.length("text")).over(before)
    return matches.withColumn("end", end).withColumn("start", F.col("end") - F.length("text"))


def _first_inside(tokens: DataFrame, base: DataFrame) -> DataFrame:
    """The first span (row, start of the token, seed) that starts within each token, be it after a bracket or quote."""
    own = F.struct("start", "end")
    both = tokens.select("row", "start", F.lit(0).alias("late"), own.alias("token"), "kind", "text")
    both = both.union(base.select("row", "start", F.lit(1), F.lit(None).cast(both.schema["token"].dataType), "kind", "text"))
    last = F.last("token", ignorenulls=True).over(Window.partitionBy("row").orderBy("start", "late").rowsBetween(Window.unboundedPreceding, 0))
    inside = both.withColumn("token", last).where("late = 1 and start < token.end")
    return inside.groupBy("row", F.col("token.start").alias("start")).agg(F.min(F.struct(F.col("start").alias("at"), "kind", "text")).alias("seed"))


def score_patterns(graph: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Scores (pattern, kind, score, support) of a graph (pattern, token, kind, n).

    ``kind`` is that of a seed or null, and ``n`` counts the token after the
    pattern. Sums are combined before each shuffle, so that a pattern as common
    as an article, or a token found everywhere, loads no task.
    """
    edges = graph.groupBy("pattern", "token").agg(F.sum("n").alias("n"))
    edges = materialize(edges)
    seeds = materialize(graph.where("kind is not null").select("token", "kind", F.lit(1.0).alias("score")).distinct())
    totals = edges.groupBy("pattern").agg(F.sum("n").alias("total"))
    tokens = seeds
    for _ in range(rounds):
        good = edges.join(tokens, "token").groupBy("pattern", "kind").agg(F.sum(F.col("n") * F.col("score")).alias("good"), F.count("*").alias("support"))
        patterns = materialize(good.join(totals, "pattern").select("pattern", "kind", (F.col("good") / (F.col("total") + SMOOTHING)).alias("score"), "support"))
        trusted = patterns.where((F.col("support") >= PATTERN_SUPPORT) & (F.col("score") >= PATTERN_SCORE))
        reached = edges.join(trusted, "pattern").groupBy("token", "kind").agg(F.avg("score").alias("score"))
        tokens = materialize(seeds.union(reached).groupBy("token", "kind").agg(F.max("score").alias("score")))
    return patterns


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The personal data in every text: one row per row of ``docs``.

    Returns ``id_col``, base (spans of the fixed forms) and found (spans that
    contexts gave away besides), both arrays of (start, rank, end, kind, text)
    by start, in code points with the end exclusive. Null and empty texts have
    neither. Repeated rows and null ids are answered one by one.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    kinds = {**PATTERNS, "token": TOKEN}
    columns = [_matches(text, p, HINTS.get(k)).alias(k) for k, p in kinds.items()]
    stored = materialize(docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), *columns))
    long = F.explode(F.array(*[F.struct(F.lit(k).alias("kind"), F.lit(i).alias("rank"), F.col(k).alias("found")) for i, k in enumerate(kinds)]))
    matches = stored.select("row", long.alias("m")).select("row", "m.kind", "m.rank", F.posexplode("m.found").alias("at", "x"))
    matches = matches.select("row", "kind", "rank", "at", "x.text", "x.between.gap", "x.between.before")
    spans = materialize(_spans(matches))

    base = spans.where((F.col("kind") != "token") & _valid(F.col("kind"), F.col("text")))
    seeds = _first_inside(spans.where("kind = 'token'"), base)
    tokens = spans.where("kind = 'token'").drop("kind", "rank").withColumn("pattern", F.lower("before")).where("pattern <> ''")
    tokens = materialize(tokens.join(seeds, ["row", "start"], "left"))
    graph = tokens.groupBy("pattern", F.coalesce("seed.text", "text").alias("token"), F.col("seed.kind").alias("kind")).agg(F.count("*").alias("n"))
    good = score_patterns(graph).where((F.col("support") >= PATTERN_SUPPORT) & (F.col("score") >= PATTERN_SCORE)).select("pattern", "kind")

    taken = base.groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("taken"))  # of one text each
    new = tokens.where(F.col("seed").isNull()).join(good, "pattern").where(_resembles(F.col("kind"), F.col("text")))
    free = ~F.exists("taken", lambda t: (t["start"] < F.col("end")) & (t["end"] > F.col("start")))
    new = new.join(taken, "row", "left").where(F.col("taken").isNull() | free)
    ranks = F.create_map(*[F.lit(x) for i, k in enumerate(PATTERNS) for x in (k, i)])
    new = new.select("row", F.lit(True).alias("new"), "start", ranks[F.col("kind")].alias("rank"), "end", "kind", "text")
    both = base.select("row", F.lit(False).alias("new"), "start", "rank", "end", "kind", "text").union(new)
    listed = both.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "rank", "end", "kind", "text", "new"))).alias("spans"))

    def part(new: bool) -> Column:
        kept = F.filter(F.coalesce("spans", F.array()), lambda s: s["new"] == new)
        return F.transform(kept, lambda s: F.struct(*[s[c].alias(c) for c in ("start", "rank", "end", "kind", "text")]))

    return stored.select("row", "id").join(listed, "row", "left").select(F.col("id").alias(id_col), part(False).alias("base"), part(True).alias("found"))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
