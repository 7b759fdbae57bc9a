"""Find passwords, access keys and other random strings in texts.

Three patterns find secrets that their surroundings or form give away.  Other
long tokens go through a battery of tests for randomness.  The alphabet is
inferred first (hexadecimal, base 32 or base 64); then a chi-squared test asks
if its symbols are equally frequent, a runs test if high and low ones take
turns as often as by chance, and a serial correlation if neighbours are
independent.  A random token passes all three; words and paths seldom do.

Short tokens pass by luck more often.  So each alphabet and length class gets
its own level: values of random tokens are spread evenly over 0 to 1, their
number can be told from the upper half, and the level is the lowest at which at
most ``FALSE_SHARE`` of the tokens found are in excess of that number.

All of it is built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cumulus.session import run_dir

ASSIGNED = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
TOKEN = r"[A-Za-z0-9+/_-]{20,}={0,2}"
KINDS = ("assign", "access", "hex", "random")

FALSE_SHARE = 0.05
LEVELS = tuple(k / 50 for k in range(1, 26))

_SPAN = "struct<start:int,end:int,hit:string>"


def _sql(text: str) -> str:
    return "r'" + text.replace("'", r"\x27") + "'"


def _spans(pattern: str) -> str:
    """SQL for the matches of a pattern in ``text``: start and end in characters, and the match.

    Positions are running sums over the text between the matches and the matches
    themselves, gathered in runs of 256 so that texts with many matches stay fast.
    """
    p = _sql(pattern)
    return f"""
    if(not text rlike {p}, cast(array() as array<{_SPAN}>),
      transform(array(named_struct('gap', transform(split(text, {p}, -1), x -> char_length(x)), 'hit', regexp_extract_all(text, {p}, 0))), m ->
        flatten(aggregate(sequence(0, cast((size(m.hit) - 1) div 256 as int)),
          named_struct('at', 0, 'out', cast(array() as array<array<{_SPAN}>>)),
          (a, c) -> transform(array(aggregate(sequence(c * 256, least(c * 256 + 255, size(m.hit) - 1)),
              named_struct('at', a.at, 'out', cast(array() as array<{_SPAN}>)),
              (b, i) -> named_struct(
                'at', b.at + get(m.gap, i) + char_length(get(m.hit, i)),
                'out', array_append(b.out, named_struct('start', b.at + get(m.gap, i),
                  'end', b.at + get(m.gap, i) + char_length(get(m.hit, i)), 'hit', get(m.hit, i)))))),
            r -> named_struct('at', r.at, 'out', array_append(a.out, r.out)))[0],
          a -> a.out)))[0])
    """


_ALPHABETS = {16: "0123456789abcdef", 32: "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", 64: "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"}


def _two_sided(z: Column) -> Column:
    """Chance of a standard normal value at least as far from zero (to about three digits)."""
    a = F.abs(z)
    return 2 / (1 + F.exp(1.5976 * a + 0.07056 * a * a * a))


def token_tests(tokens: DataFrame) -> DataFrame:
    """Adds ``alphabet`` (its size), ``n`` and ``p``, the chance that a random token looks less random.

    Expects a column ``hit``.  ``p`` is three times the least chance of the three
    tests, 1 at most.
    """
    body = F.translate(F.rtrim(F.translate("hit", "=", " ")), "-_", "+/")
    size = F.when(body.rlike("^([0-9a-f]+|[0-9A-F]+)$"), 16).when(body.rlike("^[A-Z2-7]+$"), 32).otherwise(64)
    place = F.create_map(*[x for k, a in _ALPHABETS.items() for x in (F.lit(k), F.lit(a))])
    t = tokens.withColumn("alphabet", size).withColumn("body", F.when(size == 16, F.lower(body)).otherwise(body))
    t = t.withColumn("symbols", place[F.col("alphabet")]).withColumn("n", F.length("body"))
    # each symbol's place in its alphabet, from just above 0 to just below 1
    t = t.withColumn(
        "v", F.expr("transform(split(body, ''), c -> (locate(c, symbols) - 0.5D) / alphabet)")
    ).withColumn("v", F.slice("v", 1, F.col("n")))
    counts = F.transform(F.sequence(F.lit(0), F.lit(7)), lambda k: F.size(F.filter("v", lambda x: F.floor(x * 8) == k)))
    chi = F.aggregate(counts, F.lit(0.0), lambda a, c: a + (c - F.col("n") / 8) * (c - F.col("n") / 8)) / (F.col("n") / 8)
    z_even = (F.pow(chi / 7, F.lit(1 / 3)) - (1 - 2 / 63)) / (2 / 63) ** 0.5
    turns = F.expr("size(filter(sequence(1, n - 1), i -> (get(v, i) < 0.5) != (get(v, i - 1) < 0.5)))")
    z_runs = (turns - (F.col("n") - 1) / 2) / F.sqrt((F.col("n") - 1) / 4)
    product = F.expr("aggregate(sequence(1, n - 1), 0D, (a, i) -> a + (get(v, i) - 0.5D) * (get(v, i - 1) - 0.5D))")
    z_serial = product * 12 / F.sqrt(F.col("n") - 1)
    least = F.least(F.when(z_even > 0, _two_sided(z_even) / 2).otherwise(0.5), _two_sided(z_runs), _two_sided(z_serial))
    return t.withColumn("p", F.least(F.lit(1.0), 3 * least)).drop("body", "symbols", "v")


def _length_class(n: Column) -> Column:
    return F.least(F.floor(F.log2(n) * 2), F.lit(20)).cast("int")


def levels(tested: DataFrame) -> dict[str, float]:
    """The level of each alphabet and length class, by name; at most a few dozen classes exist."""
    above = [F.sum((F.col("p") > t).cast("long")).alias(f"over_{k}") for k, t in enumerate(LEVELS)]
    rows = tested.groupBy("alphabet", _length_class(F.col("n")).alias("length")).agg(*above).collect()
    out = {}
    for r in rows:
        random = 2 * (r[f"over_{len(LEVELS) - 1}"] + 1)
        fits = [t for k, t in enumerate(LEVELS) if r[f"over_{k}"] - (1 - t) * random <= FALSE_SHARE * r[f"over_{k}"]]
        out[f"{r['alphabet']}:{r['length']}"] = min(fits, default=1.0)
    return out


def find_secrets(docs: DataFrame, *keep: str) -> DataFrame:
    """``doc_id``, the columns named in ``keep``, and ``spans`` of secrets by start and kind, for each row.

    A span has ``start``, ``end`` (characters, the end exclusive) and ``kind``:
    ``assign`` for a value of 6 or more characters given to a name such as
    password, ``access`` for access key ids, ``hex`` for 24 or more hexadecimal
    digits, ``random`` for other tokens that pass the tests.  The first three may
    overlap each other; a random token overlaps none of them.  A null text has no
    spans; repeated rows and null ids are kept.

    What the patterns find is written once to the shared folder, with the kept
    columns, so texts are searched once.
    """
    spark = docs.sparkSession
    path = run_dir(spark, "secrets")
    base = docs.select(F.col("doc_id").cast("long"), *keep, F.coalesce("text", F.lit("")).alias("text"))
    value = _sql(ASSIGNED)
    found = base.select(
        "doc_id",
        *keep,
        F.expr(f"filter({_spans(ASSIGNED)}, s -> char_length(regexp_extract(s.hit, {value}, 2)) >= 6)").alias("assign"),
        F.expr(_spans(ACCESS)).alias("access"),
        F.expr(_spans(HEX)).alias("hex"),
        F.expr(_spans(TOKEN)).alias("token"),
    )
    clear = "not exists(concat(assign, access, hex), b -> b.start < s.end and s.start < b.end)"
    found.withColumn("token", F.expr(f"filter(token, s -> {clear})")).withColumn(
        "row", F.monotonically_increasing_id()
    ).write.parquet(path)
    found = spark.read.parquet(path)
    tested = token_tests(found.where("size(token) > 0").select("row", F.explode("token").alias("s")).select("row", "s.*"))
    level = levels(tested)
    least = F.create_map(*[F.lit(x) for pair in level.items() for x in pair]) if level else F.create_map(F.lit(""), F.lit(1.0))
    name = F.concat_ws(":", F.col("alphabet"), _length_class(F.col("n")))
    random = (
        tested.where(F.col("p") > least[name])
        .groupBy("row")
        .agg(F.collect_list(F.struct("start", "end", F.lit(3).alias("k"))).alias("random"))
    )
    spans = [F.expr(f"transform({kind}, s -> named_struct('start', s.start, 'end', s.end, 'k', {k}))") for k, kind in enumerate(KINDS[:3])]
    every = F.concat(*spans, F.coalesce("random", F.array().cast("array<struct<start:int,end:int,k:int>>")))
    ordered = F.array_sort(F.transform(every, lambda s: F.struct(s["start"].alias("start"), s["k"].alias("k"), s["end"].alias("end"))))
    kinds = F.array(*map(F.lit, KINDS))
    return found.join(random, "row", "left").select(
        "doc_id",
        *keep,
        F.transform(ordered, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), kinds[s["k"]].alias("kind"))).alias("spans"),
    )


#: Spans whose marks are put into one piece of text together.
BLOCK_SPANS = 200


def redact(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """The same rows and columns with every secret in ``text`` replaced by ``mark``.

    Overlapping secrets are replaced together; ``n_chars`` follows the text where
    it is given.  A null text stays null.
    """
    packed = docs.select(F.lit(0).alias("doc_id"), "text", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row_"))
    # Spans are taken by the block, each with its own piece of the text, so that no step handles the whole text for one span.
    blocks = f"transform(sequence(0, (size(spans) - 1) div {BLOCK_SPANS}), b -> slice(spans, b * {BLOCK_SPANS} + 1, {BLOCK_SPANS}))"
    ends = f"transform({blocks}, b -> array_max(transform(b, s -> s.end)))"
    cut = F.expr(f"""
        transform(array(named_struct('blocks', {blocks}, 'ends', {ends})), x ->
          concat(
            array_join(transform(x.blocks, (b, k) ->
              transform(array(coalesce(array_max(slice(x.ends, 1, k)), 0)), from ->
                transform(array(substring(row_.text, from + 1, x.ends[k] - from)), part ->
                  aggregate(b, named_struct('out', '', 'at', from),
                    (a, s) -> if(s.start < a.at, named_struct('out', a.out, 'at', greatest(a.at, s.end)),
                      named_struct('out', concat(a.out, substring(part, a.at - from + 1, s.start - a.at), {_sql(mark)}), 'at', s.end)),
                    a -> a.out))[0])[0]), ''),
            substring(row_.text, array_max(x.ends) + 1)))[0]
    """)
    new = find_secrets(packed, "row_").withColumn("new_", F.when(F.size("spans") > 0, cut).otherwise(F.col("row_.text")))
    size = F.when(F.size("spans") > 0, F.length("new_"))
    changed = {"text": F.col("new_"), "n_chars": F.coalesce(size, F.col("row_.n_chars")) if "n_chars" in docs.columns else None}
    return new.select(*[changed.get(c, F.col(f"row_.`{c}`")).cast(docs.schema[c].dataType).alias(c) for c in docs.columns])
