"""Token ids of documents in bit-packed files.

Every id takes the fewest bits that hold the vocabulary.  A file row is a
block of consecutive documents: their packed ids as one binary value, and the
slot at which each document starts.  Documents start at a multiple of eight
slots, so a document, or any eighth slot, begins on a byte and can be unpacked
alone; a whole block unpacks in one numpy call.  Blocks are ordered by
document id within a shard, and shards by number.

The files are Parquet, so they are written and read wherever Spark can, commit
whole or not at all, and carry the id range of each block for pruning.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from leasekit.llm.text import gather, slices, words
from leasekit.session import work_dir

END_ID = 1
BLOCK_SLOTS = 1 << 18
# Widths that numpy has a type for; their ids are copied instead of being taken apart into bits.
WHOLE_BYTES = {8: "<u1", 16: "<u2", 32: "<u4"}
_REMEMBERED_WORDS = 450_000

ENCODED = "doc_id long, shard int, n_tokens long, packed binary"
BLOCKS = ("shard int, block long, width int, first_doc long, last_doc long, shard_start long, n_ids long, "
          "doc_ids array<long>, first_slots array<long>, counts array<long>, packed binary")


def pack(ids: np.ndarray, width: int) -> bytes:
    """Ids in ``width`` bits each, low bit first, filled up to a multiple of eight ids."""
    padded = np.zeros(-(-len(ids) // 8) * 8, "<u4")
    padded[:len(ids)] = ids
    if width in WHOLE_BYTES:
        return padded.astype(WHOLE_BYTES[width]).tobytes()
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")[:, :width]
    return np.packbits(bits, bitorder="little").tobytes()


def unpack(packed: bytes, width: int, start: int = 0, count: int | None = None) -> np.ndarray:
    """``count`` ids from slot ``start`` on; only their bytes are read."""
    first = start // 8 * 8
    stop = len(packed) * 8 // width if count is None else start + count
    used = np.frombuffer(packed, np.uint8)[first * width // 8:-(-stop // 8) * width]
    if width in WHOLE_BYTES:
        return used.view(WHOLE_BYTES[width])[start - first:stop - first].astype("<u4")
    bits = np.zeros((len(used) * 8 // width, 32), np.uint8)
    bits[:, :width] = np.unpackbits(used, bitorder="little").reshape(-1, width)
    return np.packbits(bits, axis=1, bitorder="little").view("<u4").ravel()[start - first:stop - first]


def pack_each(ids: np.ndarray, bounds: np.ndarray, width: int) -> pa.Array:
    """The packed ids of each document, whose ids lie between ``bounds``; all are packed in one call."""
    counts = np.diff(bounds)
    slots = -(-counts // 8) * 8
    ends = np.cumsum(slots)
    padded = np.zeros(slots.sum(), np.uint32)
    padded[np.arange(len(ids)) + np.repeat(ends - slots - bounds[:-1], counts)] = ids
    offsets = np.concatenate([[0], ends * width // 8]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(offsets), pa.py_buffer(pack(padded, width))])


class WordEncoder:
    """Encodes whole texts through their distinct words.

    The tokenizer cuts at white space before it looks for subwords, so a
    text's ids are the ids of its words in order.  Each distinct word is
    encoded once, and recent words are remembered between batches.  The
    tokenizer also ignores case and takes a mark apart from an ASCII letter or
    digit before it, so "Word," needs no encoding beside "word".
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _ids(self, distinct: list[str]) -> list[bytes]:
        """Each word's ids as 32-bit integers."""
        if len(self.known) > _REMEMBERED_WORDS:
            self.known, self.older = {}, self.known
        new = [w for w in distinct if w not in self.known]
        self.known.update((w, self.older[w]) for w in new if w in self.older)
        new = [w for w in new if w not in self.known]
        for i in range(0, len(new), 10_000):
            part = new[i:i + 10_000]
            encoded = self.tokenizer.encode_batch_fast(part, add_special_tokens=False)
            self.known.update(zip(part, (array("I", e.ids).tobytes() for e in encoded)))
        return [self.known[w] for w in distinct]

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, each text closed by ``end_id``, and the bounds of each text."""
        distinct, numbers, bounds = words(texts)
        # The strings of special tokens are matched as they are written.
        lower = pc.if_else(pc.match_substring(distinct, "<|"), distinct, pc.ascii_lower(distinct))
        stems = pc.utf8_rtrim(lower, ".,")
        marked = pc.and_(pc.equal(pc.subtract(pc.binary_length(lower), pc.binary_length(stems)), 1),
                         pc.ascii_is_alnum(pc.utf8_slice_codeunits(stems, -1)))
        marks = pc.if_else(marked, pc.utf8_slice_codeunits(lower, -1), "").dictionary_encode()
        stems = pc.if_else(marked, stems, lower).dictionary_encode()
        ids = self._ids(stems.dictionary.to_pylist() + marks.dictionary.to_pylist()) + [array("I", [end_id]).tobytes()]
        lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        flat = np.frombuffer(b"".join(ids), np.uint32)
        starts = np.cumsum(lengths) - lengths
        # A word is its stem and its marks; the last word stands for the end of a text.
        stem = np.append(np.asarray(stems.indices), len(ids) - 1)
        mark = np.append(np.asarray(marks.indices) + len(stems.dictionary), -1)
        lengths, starts = np.append(lengths, 0), np.append(starts, 0)
        flat = flat[gather(starts, lengths, np.column_stack([stem, mark]).ravel())]
        lengths = lengths[stem] + lengths[mark]
        numbers = np.insert(numbers, bounds[1:], len(distinct))
        ends = np.concatenate([[0], np.cumsum(lengths[numbers])])[bounds + np.arange(len(bounds))]
        return flat[gather(np.cumsum(lengths) - lengths, lengths, numbers)], ends


@lru_cache(maxsize=2)
def _encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder for each worker process, with the words it remembers."""
    return WordEncoder(Tokenizer.from_str(tokenizer_json))


def id_width(vocabulary: int) -> int:
    """The fewest bits that hold every id of a vocabulary."""
    return max(1, (vocabulary - 1).bit_length())


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int = END_ID) -> None:
    """Write the token ids of ``doc_id, text`` to bit-packed files at ``path``, in order of ``doc_id``.

    Texts are encoded where they are read and only packed ids are shuffled, to
    shards that hold equal shares of the documents.  Null texts count as empty
    and get the end id alone; a null ``doc_id`` sorts first; documents that
    share an id are ordered by their ids' bytes.  An empty table gives no block.
    """
    spark = docs.sparkSession
    width = id_width(Tokenizer.from_str(tokenizer_json).get_vocab_size())
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / shards for i in range(1, shards)]
    cuts = np.unique(docs.approxQuantile("doc_id", shares, 0.1 / shards) if shares else []).astype(np.float64)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_json)
        for batch in slices(batches):
            ids, bounds = encoder.encode(batch.column("text"), end_id)
            doc_ids = batch.column("doc_id")
            place = np.searchsorted(cuts, pc.fill_null(doc_ids, -2**63).to_numpy(), side="right")
            yield pa.record_batch([doc_ids, pa.array(place, pa.int32()), pa.array(np.diff(bounds)),
                                   pack_each(ids, bounds, width)], ["doc_id", "shard", "n_tokens", "packed"])

    def block(rows: list[pa.RecordBatch], shard: int, number: int, start: int) -> pa.RecordBatch:
        table = pa.Table.from_batches(rows)
        counts = table["n_tokens"].to_numpy()
        slots = -(-counts // 8) * 8
        doc_ids = table["doc_id"].to_pylist()
        row = {"shard": shard, "block": number, "width": width, "first_doc": doc_ids[0], "last_doc": doc_ids[-1],
               "shard_start": start, "n_ids": int(counts.sum()), "doc_ids": doc_ids,
               "first_slots": np.cumsum(slots) - slots, "counts": counts, "packed": b"".join(table["packed"].to_pylist())}
        schema = pa.schema([("shard", pa.int32()), ("block", pa.int64()), ("width", pa.int32()),
                            ("first_doc", pa.int64()), ("last_doc", pa.int64()), ("shard_start", pa.int64()),
                            ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                            ("first_slots", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64())),
                            ("packed", pa.binary())])
        return pa.RecordBatch.from_pylist([row], schema)

    def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, number, start, held, slots = None, 0, 0, [], 0
        for batch in slices(batches, "packed", BLOCK_SLOTS * width // 8):
            runs = np.flatnonzero(np.diff(batch.column("shard").to_numpy())) + 1
            for a, b in zip([0, *runs], [*runs, batch.num_rows]):
                part = batch.slice(a, b - a)
                here = part.column("shard")[0].as_py()
                if held and (here != shard or slots >= BLOCK_SLOTS):
                    yield (done := block(held, shard, number, start))
                    number, start, held, slots = number + 1, start + done.column("n_ids")[0].as_py(), [], 0
                if here != shard:
                    shard, number, start = here, 0, 0
                held.append(part)
                slots += pc.sum(part.column("n_tokens")).as_py()
        if held:
            yield block(held, shard, number, start)

    (docs.select("doc_id", "text").mapInArrow(encode, ENCODED)
     .repartitionById(shards, F.col("shard")).sortWithinPartitions("shard", "doc_id", "packed")
     .mapInArrow(blocks, BLOCKS).write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the files: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before it, and ``ids_crc32`` is
    the checksum of its ids as little-endian unsigned 32-bit integers.
    """
    files = spark.read.parquet(path)
    totals = files.groupBy("shard").agg(F.sum("n_ids").alias("total"))  # a row for each shard
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("shard", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))

    def documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                value = {name: batch.column(name)[row] for name in batch.schema.names}
                ids = unpack(value["packed"].as_buffer(), value["width"].as_py())
                counts, first = (value[k].values.to_numpy() for k in ("counts", "first_slots"))
                starts = value["base"].as_py() + value["shard_start"].as_py() + np.cumsum(counts) - counts
                sums = [zlib.crc32(ids[a:a + n]) for a, n in zip(first, counts)]
                yield pa.record_batch([value["doc_ids"].values, pa.array(starts), pa.array(counts),
                                       pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return (files.join(F.broadcast(bases), "shard")
            .select("base", "width", "shard_start", "doc_ids", "first_slots", "counts", "packed")
            .mapInArrow(documents, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def document_ids(spark: SparkSession, path: str, doc_id: int) -> np.ndarray | None:
    """The token ids of one document, from the one block that holds it; None if there is none."""
    rows = (spark.read.parquet(path).filter((F.col("first_doc") <= doc_id) & (F.col("last_doc") >= doc_id))
            .withColumn("at", F.array_position("doc_ids", F.lit(doc_id)).cast("int")).filter("at > 0")
            .select("width", "packed", F.element_at("first_slots", F.col("at")).alias("first"),
                    F.element_at("counts", F.col("at")).alias("count")).limit(1).collect())
    return unpack(rows[0].packed, rows[0].width, rows[0].first, rows[0]["count"]) if rows else None


def token_file_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every document, write the ids to token files, and list the documents as read back from them."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer_json = file.read()
    path = work_dir(spark, "token-files")
    write_token_files(spark.read.parquet(f"{sf_dir}/documents.parquet"), path, tokenizer_json)
    return read_token_files(spark, path)
