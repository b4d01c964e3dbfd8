"""Byte-level BPE encoding and decoding with recursive DuckDB queries.

Every Spark partition cuts its texts into words, encodes the pieces of each
word it has not seen before, and looks the rest up. New pieces are encoded together: one
row per token position joins the merge table, the leftmost pair of minimum
rank of every piece is contracted, and the query recurses until no pair of any
piece can be merged. An ordered aggregation over the vocabulary turns token
ids back into bytes.

Nulls and empty texts encode to no tokens. Texts are never cut; documents that
repeat are encoded each on its own row.
"""

from __future__ import annotations

import base64
import os
import re
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scoutlake.llm.common import documents
from scoutlake.session import ship_package

# Split pattern published with the byte-level vocabulary.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
                 r"""|\s+(?!\S)|\s+""")
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"

# Pieces encoded by one recursive query, and contractions before a longer piece
# continues in the next query: they bound the intermediate rows.
PIECES_PER_QUERY = 50_000
STEPS_PER_QUERY = 200
# Bytes from which a piece is first cut where no token can lie across. What stays
# longer is encoded on its own, with all places of a pair contracted at once.
LONG_PIECE = 300
# Memory for words that a worker remembers, in each of two generations, and what
# an entry takes besides its characters.
REMEMBERED_BYTES = 40_000_000
ENTRY_BYTES = 330

SPACE_RUN = re.compile(r"\s\s|^\s|\s\Z")
WORD_START = re.compile(r"(?<=\S)(?= \S)")

# Every way to put a token together from two others. The merged token's id is
# also the rank of the merge.
MERGES_SQL = """
CREATE TABLE merges AS
SELECT (l.id << 32) | r.id AS pair, v.id AS merged
FROM (SELECT *, unnest(range(1, length(token))) AS cut FROM vocabulary) AS v
JOIN vocabulary AS l ON l.token = v.token[:cut]
JOIN vocabulary AS r ON r.token = v.token[cut + 1:]
"""

# One row per token position joins the merge table; each piece contracts its
# leftmost pair of minimum rank; pieces without a pair left drop out.
CONTRACT_SQL = """
WITH RECURSIVE state AS (
    SELECT piece, ids, 0 AS step FROM start
    UNION ALL
    SELECT piece, ids[:(best & 4294967295) - 1] || [best >> 32] || ids[(best & 4294967295) + 2:],
           step + 1
    FROM state JOIN (
        SELECT piece, min((merged << 32) | pos) AS best
        FROM (SELECT piece, unnest(range(1, length(ids))) AS pos,
                     unnest(ids[:-2]) AS token, unnest(ids[2:]) AS next
              FROM state WHERE step < {steps} AND length(ids) > 1) AS positions
        JOIN merges ON pair = (token << 32) | next
        GROUP BY piece
    ) AS leftmost USING (piece)
)
SELECT piece, arg_max(ids, step) AS ids, max(step) AS steps
FROM state GROUP BY piece ORDER BY piece
"""

# The merges that a single long piece can ever use.
RELEVANT_SQL = """
CREATE OR REPLACE TABLE relevant AS
SELECT pair, merged FROM merges JOIN vocabulary ON id = merged WHERE contains($1, token)
"""

# For a single long piece: contract the pair of minimum rank wherever it stands,
# from the left, so that the steps are as many as the different merges. Of
# places that overlap, every other one counts.
CONTRACT_ALL_SQL = """
WITH RECURSIVE state AS (
    SELECT ids, 0 AS step FROM start
    UNION ALL
    SELECT list(coalesce(chosen, token) ORDER BY pos) FILTER (NOT swallowed), any_value(step) + 1
    FROM (
        SELECT *, coalesce(lag(chosen) OVER (ORDER BY pos) IS NOT NULL, false) AS swallowed
        FROM (
            SELECT *, CASE WHEN merged = least
                           AND row_number() OVER (PARTITION BY merged = least, pos - place ORDER BY pos) % 2 = 1
                           THEN merged END AS chosen
            FROM (
                SELECT *, row_number() OVER (PARTITION BY merged = least ORDER BY pos) AS place
                FROM (
                    SELECT pos, token, step, merged, min(merged) OVER () AS least
                    FROM (SELECT step, unnest(range(1, length(ids) + 1)) AS pos,
                                 unnest(ids) AS token, unnest(ids[2:] || [-1]) AS next FROM state) AS positions
                    LEFT JOIN relevant ON pair = (token << 32) | next
                ) AS ranked
                WHERE least IS NOT NULL
            ) AS placed
        ) AS marked
    ) AS contracted
    HAVING count(*) > 0
)
SELECT arg_max(ids, step) AS ids FROM state
"""

DECODE_SQL = """
SELECT piece, string_agg(token, '' ORDER BY pos) AS text
FROM (SELECT piece, unnest(ids) AS id, generate_subscripts(ids, 1) AS pos FROM encoded)
JOIN vocabulary USING (id)
GROUP BY piece ORDER BY piece
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a rank file."""
    with open(path, "rb") as lines:
        pairs = (line.split() for line in lines)
        return {base64.b64decode(p[0]): int(p[1]) for p in pairs if p}


class PieceCodec:
    """Encodes and decodes pieces in a private in-memory DuckDB.

    Bytes are held as text with one character per byte (Latin-1), which
    DuckDB concatenates and aggregates as strings.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        import duckdb
        import regex
        self.ranks = ranks
        self.split = regex.compile(pattern).findall
        # Ids (packed as 32-bit integers) and decoded bytes of words and pieces.
        self.known: dict[str, tuple[bytes, bytes]] = {}
        self.older: dict[str, tuple[bytes, bytes]] = {}
        self.size = 0
        self.longest = max(map(len, ranks))
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "120MB"})
        vocabulary = pa.table({"token": [b.decode("latin-1") for b in ranks],
                               "id": pa.array(ranks.values(), pa.int64())})
        self.db.register("ranked", vocabulary)
        self.db.execute("CREATE TABLE vocabulary AS SELECT * FROM ranked")
        self.db.unregister("ranked")
        self.db.execute(MERGES_SQL)
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)

    def _query(self, sql: str, name: str, rows: pa.Table) -> pa.Table:
        self.db.register(name, rows)
        try:
            return self.db.sql(sql).to_arrow_table()
        finally:
            self.db.unregister(name)

    def _contract(self, raw: list[bytes]) -> list[bytes]:
        """Packed token ids of each byte string, by the recursive query."""
        query = CONTRACT_SQL.format(steps=STEPS_PER_QUERY)
        state = id_lists(self.bytes[np.frombuffer(b"".join(raw), dtype=np.uint8)], map(len, raw))
        done = [b""] * len(raw)
        left = np.arange(len(raw))
        while len(left):
            found = self._query(query, "start", pa.table(
                {"piece": pa.array(left, pa.int64()), "ids": state}))
            open_ = np.asarray(found["steps"]) == STEPS_PER_QUERY
            finished = found["ids"].filter(pa.array(~open_)).combine_chunks()
            for piece, ids in zip(left[~open_].tolist(), packed_lists(finished)):
                done[piece] = ids
            left = left[open_]
            state = found["ids"].filter(pa.array(open_)).combine_chunks()
        return done

    def _decode(self, encoded: list[bytes]) -> list[bytes]:
        """The bytes that each list of packed ids stands for."""
        ids = np.frombuffer(b"".join(encoded), dtype=np.int32)
        found = self._query(DECODE_SQL, "encoded", pa.table({
            "piece": pa.array(np.arange(len(encoded))),
            "ids": id_lists(ids.astype(np.int64), (len(e) // 4 for e in encoded))}))
        return [t.encode("latin-1") for t in found["text"].to_pylist()]

    def _parts(self, raw: bytes) -> list[bytes]:
        """Cut a long piece wherever none of its tokens can lie across."""
        ranks, parts, start, reach = self.ranks, [], 0, 0
        for at in range(len(raw)):
            if 0 < at == reach:
                parts.append(raw[start:at])
                start = at
            for end in range(min(len(raw), at + self.longest), max(reach, at + 1), -1):
                if raw[at:end] in ranks:
                    reach = end
                    break
            reach = max(reach, at + 1)
        return [*parts, raw[start:]]

    def _contract_long(self, raw: bytes) -> bytes:
        """Packed token ids of one long byte string."""
        self.db.execute(RELEVANT_SQL, [raw.decode("latin-1")])
        start = pa.table({"ids": id_lists(self.bytes[np.frombuffer(raw, dtype=np.uint8)], [len(raw)])})
        return packed_lists(self._query(CONTRACT_ALL_SQL, "start", start)["ids"].combine_chunks())[0]

    def _encode(self, pieces: list[str]) -> list[bytes]:
        """Packed token ids of each piece."""
        parts = [[raw] if len(raw) < LONG_PIECE else self._parts(raw) for raw in (p.encode("utf-8") for p in pieces)]
        # A part that is itself a token needs no merging.
        ids = {raw: np.int32(self.ranks[raw]).tobytes() if raw in self.ranks else None
               for raw in chain.from_iterable(parts)}
        rest = [raw for raw, known in ids.items() if known is None]
        ids |= {raw: self._contract_long(raw) for raw in rest if len(raw) >= LONG_PIECE}
        rest = [raw for raw in rest if len(raw) < LONG_PIECE]
        for at in range(0, len(rest), PIECES_PER_QUERY):
            part = rest[at:at + PIECES_PER_QUERY]
            ids.update(zip(part, self._contract(part)))
        return [b"".join([ids[raw] for raw in p]) for p in parts]

    def _remember(self, word: str, both: tuple[bytes, bytes]) -> None:
        self.known[word] = both
        self.size += ENTRY_BYTES + len(word) + len(both[0]) + len(both[1])

    def learn(self, words: set[str]) -> None:
        """Encode the words not seen before and remember their ids and the
        bytes that the ids decode to. Pieces are remembered alike: they return
        in other words. When a generation of words is full, those that return
        during the next one are kept, so common words stay."""
        if self.size > REMEMBERED_BYTES:
            self.known, self.older, self.size = {}, self.known, 0
        known, older = self.known, self.older

        def unknown(found):
            for word in found:
                if word not in known:
                    if word in older:
                        self._remember(word, older.pop(word))
                    else:
                        yield word

        new = list(unknown(words))
        if new:
            pieces = [self.split(w) for w in new]
            distinct = list(unknown(set(chain.from_iterable(pieces))))
            if distinct:
                ids = self._encode(distinct)
                for piece, both in zip(distinct, zip(ids, self._decode(ids))):
                    self._remember(piece, both)
            for word, parts in zip(new, pieces):
                if len(parts) != 1:
                    both = [known[p] for p in parts]
                    self._remember(word, (b"".join([b[0] for b in both]), b"".join([b[1] for b in both])))


def id_lists(ids: np.ndarray, lengths) -> pa.ListArray:
    """Consecutive lists of the given lengths over ``ids``."""
    ends = np.cumsum([0, *lengths])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))


def packed_lists(lists: pa.ListArray) -> list[bytes]:
    """The integers of every list, packed in 32 bits each."""
    ids = np.asarray(lists.flatten()).astype(np.int32).tobytes()
    ends = np.cumsum([0, *np.asarray(lists.value_lengths())]) * 4
    return [ids[a:b] for a, b in pairwise(ends.tolist())]


def text_words(text: str) -> list[str]:
    """Cut before every space that stands alone between two visible
    characters. No piece of the split pattern crosses such a place, so each
    word can be split and encoded by itself."""
    if SPACE_RUN.search(text):
        return WORD_START.split(text)
    first, *rest = text.split(" ")
    return [first, *[" " + w for w in rest]]


_codecs: dict[tuple[str, str], PieceCodec] = {}


def _codec(path: str, ranks, pattern: str) -> PieceCodec:
    """One codec per worker process and vocabulary, reused by later tasks."""
    if (path, pattern) not in _codecs:
        _codecs[path, pattern] = PieceCodec(ranks.value, pattern)
    return _codecs[path, pattern]


def round_trip(df: DataFrame, vocabulary: str | None = None, id_col: str = "doc_id",
               text_col: str = "text", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Encode every text and decode its ids again.

    ``vocabulary`` is a rank file; by default the one in the folder that
    TOKENIZER_DIR names. It is read once and broadcast (its size is that of
    the vocabulary, whatever the data). Returns the id column, ``token_ids``
    (array of int) and ``decoded`` (the bytes the ids stand for).
    """
    spark = df.sparkSession
    ship_package(spark)
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    ranks = spark.sparkContext.broadcast(read_ranks(path))

    def encode(batches):
        codec = _codec(path, ranks, pattern)
        for batch in batches:
            # A few rows at a time: a batch may hold many long texts.
            for at, texts in text_runs(batch.column(1)):
                words = [text_words(t) if t else [] for t in texts]
                codec.learn(set(chain.from_iterable(words)))
                known = codec.known
                ids, decoded = [], []
                for row in words:
                    both = [known[w] for w in row]
                    ids.append(b"".join([b[0] for b in both]))
                    decoded.append(b"".join([b[1] for b in both]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(texts)),
                     id_lists(np.frombuffer(b"".join(ids), dtype=np.int32), (len(i) // 4 for i in ids)),
                     pa.array(decoded, pa.binary())],
                    names=["id", "token_ids", "decoded"])

    schema = T.StructType([T.StructField("id", df.schema[id_col].dataType),
                           T.StructField("token_ids", T.ArrayType(T.IntegerType())),
                           T.StructField("decoded", T.BinaryType())])
    return (df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(encode, schema).withColumnRenamed("id", id_col))


def text_runs(column, characters: int = 1_000_000):
    """Split an Arrow text column into runs of about ``characters``; yields
    the offset of each run and its texts."""
    at, run, size = 0, [], 0
    for text in column:
        run.append(text.as_py())
        size += len(run[-1] or "")
        if size >= characters:
            yield at, run
            at, run, size = at + len(run), [], 0
    if run:
        yield at, run


def ids_text(ids: Column) -> Column:
    """Decimal ids joined by one space."""
    return F.array_join(ids.cast("array<string>"), " ")


def token_digests(spark, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes, per document."""
    coded = round_trip(documents(spark, data_dir))
    return coded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids_text(F.col("token_ids")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
