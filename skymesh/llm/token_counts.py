"""Token counts of whole texts, which stay where they are."""

from __future__ import annotations

from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .batches import slices
from .token_cache import TokenCache, kept, piece_encoder, tokenizer_json


#: Longer pieces are not worth a place in the table.
LONGEST_PIECE = 40
#: Text whose pieces are counted at once: the more, the fewer counts leave the worker.
COUNTED_BYTES = 16 << 20


def _pieces(text: str) -> list[str]:
    return text.replace("\n", " ").split(" ")


def frequent_pieces(texts: DataFrame, size: int) -> list[str]:
    """The most frequent pieces of all texts, at most ``size``; of equally frequent ones all or none.

    Every text is counted where it is; only pieces with their counts move.  How many pieces
    have each count tells the least count that fits, so no more than the result is collected.
    """
    def work(batches):
        for batch in slices(batches, limit=COUNTED_BYTES):
            lines = pc.replace_substring(batch.column("text"), "\n", " ")
            counts = pc.value_counts(pc.list_flatten(pc.split_pattern(lines, " ")))
            short = counts.filter(pc.less_equal(pc.utf8_length(counts.field("values")), LONGEST_PIECE))
            yield pa.RecordBatch.from_arrays(short.flatten(), ["piece", "n"])

    counts = (texts.select("text").mapInArrow(work, "piece string, n long")
              .groupBy("piece").agg(F.sum("n").alias("n")).persist())
    try:
        levels = sorted(counts.groupBy("n").agg(F.count("*").alias("pieces")).collect(), reverse=True)
        held = accumulate(level.pieces for level in levels)
        fitting = [level.n for level, pieces in zip(levels, held) if pieces <= size]
        return [row.piece for row in counts.where(F.col("n") >= fitting[-1]).collect()] if fitting else []
    finally:
        counts.unpersist()


def count_tokens(docs: DataFrame, tokenizer_path: str | None = None, id_col: str = "doc_id",
                 text_col: str = "text", table_size: int = 50_000) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens)`` for every row; a NULL text counts as empty.

    For tokenizers that drop white space, so that texts can be cut at spaces and
    line ends without changing a token.  The token counts of the most
    frequent pieces of the whole corpus, at most ``table_size``, are broadcast; a worker
    encodes any other piece once and remembers it for all its tasks.  Special strings
    inside a text count as the tokenizer's defaults have it.
    """
    spark = docs.sparkSession
    definition = tokenizer_json(tokenizer_path, "word_bpe_49k.json")
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    pieces = frequent_pieces(texts, table_size)
    encoded = Tokenizer.from_str(definition).encode_batch(pieces, add_special_tokens=False)
    shared = spark.sparkContext.broadcast({"definition": definition, "table": dict(zip(pieces, map(len, encoded)))})

    def work(batches):
        encode = kept(shared, "encode", lambda: piece_encoder(shared.value["definition"]))
        lengths = kept(shared, "lengths", lambda: TokenCache(lambda piece: len(encode(piece)) // 4, shared.value["table"]))
        for batch in slices(batches):
            counts = [sum(map(lengths.__getitem__, _pieces(t))) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pc.binary_length(batch.column("text")).cast("int64"),
                 pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    return texts.mapInArrow(work, "doc_id long, n_bytes long, n_tokens long")
