"""Secret scans: known secret formats, and tokens that pass for random.

Everything runs as SQL expressions over whole texts. Three formats are found
by pattern. Other long tokens of mixed letters and digits go through a battery
of randomness tests on the alphabet of their inferred encoding: chi-squared
uniformity of the characters, the number of runs above and below the middle of
the alphabet, runs of one kind of character together with the share of vowels,
and serial correlation. A token stays a suspect unless the battery shows
structure. How much evidence that takes is set over all tokens of the same
encoding and length class, for short and long tokens alike: the
Benjamini-Hochberg procedure bounds the expected share of real keys among the
tokens let go, and where ordinary identifiers would still make up much of what
is flagged, less evidence is asked for.

Null texts count as empty. Rows are judged one by one, so repeated rows give
equal results. Offsets count code points; ends are exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoutlake.llm.common import documents

# Kind, pattern without capturing groups, a cheap test for texts that may hold
# a match, and the least length of the match's last run of characters.
ASSIGN = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+""")
VALUE_PREFIX = r"""^(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
FORMATS = [
    ("assign", ASSIGN, r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]""", 6),
    ("access", r"AKIA[A-Z0-9]+", r"AKIA[A-Z0-9]{16}", 20),
    ("hex", r"[0-9a-f]{24,}+", r"[0-9a-f]{24}", 24),
]
KINDS = [f[0] for f in FORMATS] + ["random"]

# Tokens to test: 20 characters or more, with a letter and a digit. An equals
# sign is padding at the end of a token, or stands between a name and its value.
TOKEN_CHARS = "[A-Za-z0-9+/_-]"
PADDING = f"=++(?!{TOKEN_CHARS})"
TOKEN = (rf"(?<!{TOKEN_CHARS})(?=[A-Za-z+/_-]*+[0-9])(?=[0-9+/_-]*+[A-Za-z])"
         rf"(?:{TOKEN_CHARS}{{20,}}+(?:{PADDING})?|{TOKEN_CHARS}{{19}}{PADDING}|{TOKEN_CHARS}{{18}}(?===){PADDING})")

DIGITS, LOWER = "0123456789", "abcdefghijklmnopqrstuvwxyz"
UPPER = LOWER.upper()
# Encodings in the order they are tried: name, pattern of the token, alphabet.
ENCODINGS = [
    ("hex", "^[0-9a-f]+$", DIGITS + "abcdef"),
    ("hex_upper", "^[0-9A-F]+$", DIGITS + "ABCDEF"),
    ("base32", "^[A-Z2-7]+=*$", UPPER + "234567"),
    ("base36", "^[0-9a-z]+$", DIGITS + LOWER),
    ("base36_upper", "^[0-9A-Z]+$", DIGITS + UPPER),
    ("base64", "^[A-Za-z0-9+/]+=*$", UPPER + LOWER + DIGITS + "+/"),
    ("base64_url", "^[A-Za-z0-9_-]+=*$", UPPER + LOWER + DIGITS + "-_"),
]

# Bound on the expected share of random tokens among those let go.
FALSE_DISCOVERY_RATE = 0.01
# Share of ordinary tokens among those flagged above which less evidence of
# structure suffices, and the largest share of random tokens given up for it.
ORDINARY_RATE = 0.1
MOST_KEYS_LOST = 0.05
# Weight of the test for words among the four; the others share the rest.
WORD_WEIGHT = 0.7
P_BINS_PER_DECADE = 20


def _spans(text: Column, pattern: str, hint: str) -> Column:
    """All leftmost, non-overlapping matches as (start, end, value). Each
    match is taken with the text before it; the end of the text closes the
    last gap. Texts without the hint skip the work."""
    whole = F.lit(rf"(?s)(.*?)(?:({pattern})|\z)")
    pairs = F.arrays_zip(F.regexp_extract_all(text, whole, F.lit(1)).alias("gap"),
                         F.regexp_extract_all(text, whole, F.lit(2)).alias("value"))
    empty = F.expr("struct(0 AS at, CAST(array() AS array<struct<start:int,end:int,value:string>>) AS found)")

    def add(state, pair):
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        span = F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.when(end > start, F.concat(state["found"], F.array(span)))
                        .otherwise(state["found"]).alias("found"))

    none = F.expr("CAST(array() AS array<struct<start:int,end:int,value:string>>)")
    return F.when(text.rlike(hint), F.aggregate(pairs, empty, add, lambda s: s["found"])).otherwise(none)


def _upper_tail(z: Column) -> Column:
    """Upper tail of the standard normal, by a logistic approximation that is
    within 0.0002 of it."""
    z = F.least(F.greatest(z, F.lit(-8.0)), F.lit(20.0))
    return 1 / (1 + F.exp(1.5976 * z + 0.070566 * z * z * z))


def _encoding(token: Column) -> Column:
    """Name and alphabet of the first encoding that fits, with the chance that
    two and three random characters are of one kind (small, capital, digit,
    other) and that a random letter is a vowel; null if none fits."""
    chosen = F.lit(None)
    for name, pattern, alphabet in reversed(ENCODINGS):
        kinds = [sum(c in kind for c in alphabet) / len(alphabet) for kind in (LOWER, UPPER, DIGITS, "+/-_")]
        letters = [c.lower() for c in alphabet if c.isalpha()]
        facts = {"name": name, "alphabet": alphabet, "two": sum(x ** 2 for x in kinds), "three": sum(x ** 3 for x in kinds),
                 "vowels": sum(c in "aeiou" for c in letters) / len(letters)}
        chosen = F.when(token.rlike(pattern), F.struct(*[F.lit(v).alias(k) for k, v in facts.items()])).otherwise(chosen)
    return chosen


def _wordlike(body: Column, code: Column) -> Column:
    """Standard score of how much a token looks like words: long runs of one
    kind of character, and many vowels. A random token scores around 0."""
    length = lambda pattern, mark: F.length(F.regexp_replace(body, F.lit(pattern), F.lit(mark))).cast("double")
    steps = F.length(body) - 1.0
    spread = steps * code["two"] * (1 - code["two"]) + 2 * (steps - 1) * (code["three"] - code["two"] * code["two"])
    changes = length("[a-z]++|[A-Z]++|[0-9]++|[^A-Za-z0-9]++", "x") - 1
    letters, vowels = length("[^A-Za-z]++", ""), length("[^AEIOUaeiou]++", "")
    excess = (vowels - code["vowels"] * letters) / F.sqrt(F.greatest(code["vowels"] * (1 - code["vowels"]) * letters, F.lit(1e-9)))
    return (excess - (changes - steps * (1 - code["two"])) / F.sqrt(spread)) / 2 ** 0.5


def _extend(rows: Column, fields: list[str], **new) -> Column:
    """Add fields to an array of structs. Later steps then read each value
    instead of repeating its expression."""
    return F.transform(rows, lambda r: F.struct(
        *[r[f].alias(f) for f in fields], *[make(r).alias(name) for name, make in new.items()]))


def _sum(values: Column, start: float = 0.0) -> Column:
    return F.aggregate(values, F.lit(start), lambda a, b: a + b)


def suspects(text: Column) -> Column:
    """Long mixed tokens as (start, end, encoding, class, p): the inferred
    encoding, the length class, and the probability that a random token looks
    as structured as this one, by the strongest of four tests (weighted Bonferroni)."""
    rows = _extend(_spans(text, TOKEN, TOKEN), ["start", "end"],
                   body=lambda r: F.rtrim(r["value"], F.lit("=")), code=lambda r: _encoding(r["value"]))
    rows = F.filter(rows, lambda r: r["code"].isNotNull() & (F.length(r["body"]) > 2))
    kept = ["start", "end", "encoding", "n", "k", "words"]
    rows = _extend(
        rows, ["start", "end", "body"], encoding=lambda r: r["code"]["name"],
        alphabet=lambda r: r["code"]["alphabet"], n=lambda r: F.length(r["body"]).cast("double"),
        k=lambda r: F.length(r["code"]["alphabet"]).cast("double"), words=lambda r: _wordlike(r["body"], r["code"]))
    rows = _extend(
        rows, kept,
        ranks=lambda r: F.transform(F.split(r["body"], ""), lambda c: F.instr(r["alphabet"], c).cast("double")),
        squares=lambda r: _sum(F.transform(F.split(r["alphabet"], ""), lambda c: F.pow(
            r["n"] - F.length(F.replace(r["body"], c, F.lit(""))), F.lit(2)))))
    rows = _extend(
        rows, [*kept, "ranks", "squares"], mean=lambda r: _sum(r["ranks"]) / r["n"],
        high=lambda r: F.array_join(F.transform(r["ranks"], lambda x: F.when(x > r["k"] / 2, "1").otherwise("0")), ""))
    rows = _extend(
        rows, [*kept, "squares"], centred=lambda r: F.transform(r["ranks"], lambda x: x - r["mean"]),
        runs=lambda r: F.length(F.regexp_replace(r["high"], "0+|1+", "x")),
        expected=lambda r: 1 + 2 * F.length(F.replace(r["high"], F.lit("0"), F.lit("")))
        * F.length(F.replace(r["high"], F.lit("1"), F.lit(""))) / r["n"])

    def uniformity(r):
        excess = r["squares"] * r["k"] / r["n"] - r["n"] - (r["k"] - 1)
        return excess / F.sqrt(2 * (r["k"] - 1) * (r["n"] - 1) / r["n"])

    def run_count(r):
        spread = (r["expected"] - 1) * (r["expected"] - 2) / (r["n"] - 1)
        return F.abs(r["runs"] - r["expected"]) / F.sqrt(F.greatest(spread, F.lit(1e-9)))

    def serial(r):
        pairs = F.zip_with(F.slice(r["centred"], F.lit(1), F.size(r["centred"]) - 1),
                           F.slice(r["centred"], F.lit(2), F.size(r["centred"]) - 1), lambda a, b: a * b)
        power = _sum(F.transform(r["centred"], lambda x: x * x), 1e-9)
        return F.abs(_sum(pairs) / power + 1 / (r["n"] - 1)) * F.sqrt(r["n"])

    rows = _extend(rows, kept, chi=uniformity, run=run_count, serial=serial)
    return _extend(
        rows, ["start", "end", "encoding"], **{
            "class": lambda r: F.floor(F.log2(r["n"])).cast("int"),
            "p": lambda r: F.least(F.lit(1.0), _upper_tail(r["words"]) / WORD_WEIGHT, 3 / (1 - WORD_WEIGHT) * F.least(
                _upper_tail(r["chi"]), 2 * _upper_tail(r["run"]), 2 * _upper_tail(r["serial"])))})


def structure_limit(bins: dict[int, int], rate: float = FALSE_DISCOVERY_RATE) -> float:
    """Largest p-value that counts as structure, for tokens counted by bin of
    their p-value (0 for 1, P_BINS_PER_DECADE bins for each power of ten).

    Random tokens spread evenly over all p-values, and ordinary ones hardly
    reach the upper half. So twice the count there estimates the random ones,
    and what else is flagged is ordinary.
    """
    total, limit = sum(bins.values()), 0.0
    edge = lambda b: 10 ** (-b / P_BINS_PER_DECADE)
    random = min(total, 2 * sum(n for b, n in bins.items() if edge(b + 1) >= 0.5))
    let_go = 0
    for b in sorted(bins, reverse=True):
        ordinary = total - let_go - random * (1 - limit)
        let_go += bins[b]
        if edge(b) <= rate * let_go / total or (
                edge(b) <= MOST_KEYS_LOST and ordinary > ORDINARY_RATE * (total - let_go + bins[b])):
            limit = edge(b)
    return limit


def calibrate(df: DataFrame, text_col: str = "text", rate: float = FALSE_DISCOVERY_RATE) -> dict:
    """Largest p-value that counts as structure, per encoding and length class,
    from counts in narrow p-value bins: neither their number nor the result
    grows with the data."""
    found = df.select(F.explode(suspects(F.coalesce(F.col(text_col), F.lit("")))).alias("s")).select("s.*")
    counts = (found.groupBy("encoding", "class",
                            F.floor(-F.log10(F.greatest("p", F.lit(1e-30))) * P_BINS_PER_DECADE).alias("bin"))
              .count())
    bins: dict = {}
    for r in counts.collect():
        bins.setdefault((r["encoding"], r["class"]), {})[r["bin"]] = r["count"]
    return {key: structure_limit(own, rate) for key, own in bins.items()}


def known_spans(text: Column) -> Column:
    """Secrets in a known format as (start, kind number, end), by start."""
    def of_kind(number: int) -> Column:
        kind, pattern, hint, least = FORMATS[number]

        def long_enough(span):
            value = span["value"]
            if kind == "assign":
                value = F.regexp_replace(value, VALUE_PREFIX, "")
            return F.length(value) >= least

        return F.transform(F.filter(_spans(text, pattern, hint), long_enough), lambda s: F.struct(
            s["start"].alias("start"), F.lit(number).alias("kind"), s["end"].alias("end")))

    return F.array_sort(F.concat(*map(of_kind, range(len(FORMATS)))))


def scan(df: DataFrame, text_col: str = "text", limits: dict | None = None, spans: str = "secret_spans") -> DataFrame:
    """Add the column ``spans``: an array of (start, kind, end), where kind
    counts in ``KINDS``. Formats come first among equal starts; random tokens
    that overlap a known format are part of it and not listed again."""
    limits = calibrate(df, text_col) if limits is None else limits
    text = F.coalesce(F.col(text_col), F.lit(""))
    table = F.create_map(*[F.lit(x) for (e, c), p in limits.items() for x in (f"{e}/{c}", p)]) if limits else None

    def random(s):
        limit = F.lit(0.0) if table is None else F.coalesce(
            F.try_element_at(table, F.concat_ws("/", s["encoding"], s["class"].cast("string"))), F.lit(0.0))
        return s["p"] > limit

    base, tested = f"{spans}_known", f"{spans}_tested"
    marked = df.withColumn(base, known_spans(text)).withColumn(tested, F.filter(suspects(text), random))
    extra = F.transform(
        F.filter(F.col(tested), lambda s: ~F.exists(F.col(base), lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))),
        lambda s: F.struct(s["start"].alias("start"), F.lit(len(FORMATS)).alias("kind"), s["end"].alias("end")))
    return marked.withColumn(spans, F.array_sort(F.concat(F.col(base), extra))).drop(base, tested)


def redact(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """The text with every span replaced by ``mark``; overlapping spans share one."""
    start = F.expr("struct(0 AS at, CAST(array() AS array<string>) AS parts)")

    def cut(state, s):
        fresh = s["start"] >= state["at"]
        piece = F.substring(text, state["at"] + 1, s["start"] - state["at"])
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"),
                        F.when(fresh, F.concat(state["parts"], F.array(piece, F.lit(mark))))
                        .otherwise(state["parts"]).alias("parts"))

    whole = F.aggregate(spans, start, cut, lambda s: F.concat(
        F.array_join(s["parts"], ""), F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def _equals(value: int):
    return lambda x: x == value


def document_secrets(spark, data_dir: str) -> DataFrame:
    """Secrets of every document: counts per format, a digest of the format
    matches and all spans."""
    found = scan(documents(spark, data_dir))
    spans = F.col("secret_spans")
    kinds = F.transform(spans, lambda s: s["kind"])
    counts = [F.size(F.array_remove(F.transform(kinds, _equals(i)), False)).cast("long").alias(f"n_{kind}")
              for i, kind in enumerate(KINDS)]
    base = F.filter(spans, lambda s: s["kind"] < len(FORMATS))
    return found.select("doc_id", *counts[:-1],
                        F.sha2(spans_text(base).cast("binary"), 256).alias("base_sha256"),
                        spans_text(spans).alias("spans"), counts[-1])
