"""Token counts of documents by a two-tier lookup on the map side.

Tier one is a table of the most frequent words with their token counts, sent to
every worker; its size is bounded by `table_words`.  Tier two is each worker's
own cache of the words it had to encode.  No word is ever shuffled.  The table
is chosen from a bounded sample of documents and only saves work: every count is
exact for the whole text, whatever the table holds.

Defined results: a NULL text counts as empty and has 0 bytes and 0 tokens.
Repeated rows are counted each.  Only `doc_id` and `text` are read.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.common import bounded_sample, chunks, read_table, texts_as_bytes
from touchline.llm.tokens import PIECES, WordLengths, loaded, tokenizer_file

TABLE_WORDS = 50_000
SAMPLE_DOCUMENTS = 5_000
LIMIT = 4096


def frequent_words(docs: DataFrame, path: str, table_words: int = TABLE_WORDS, sample_documents: int = SAMPLE_DOCUMENTS) -> dict[str, int]:
    """Token counts of the words that are most frequent in a sample."""

    def tally(batches):
        seen: Counter[str] = Counter()
        for b in batches:
            for text in b.column("text").to_pylist():
                seen.update((text or "").split(" "))
        top = seen.most_common(table_words)
        yield pa.RecordBatch.from_pydict({"word": pa.array([w for w, _ in top], pa.string()), "n": pa.array([n for _, n in top], pa.int64())})

    counted = bounded_sample(docs.select("doc_id", "text"), sample_documents).select("text").mapInArrow(tally, "word string, n long")
    top = counted.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(table_words).collect()
    words = [r["word"] for r in top if r["word"].strip() == r["word"] != "" and "▁" not in r["word"]]
    return dict(zip(words, WordLengths(path).measure(words)))


def count_tokens(docs: DataFrame, path: str, table_words: int = TABLE_WORDS) -> DataFrame:
    """doc_id, n_bytes and n_tokens of every document."""
    table = docs.sparkSession.sparkContext.broadcast(frequent_words(docs, path, table_words))

    def count(batches):
        words = loaded(WordLengths, path)
        for b in batches:
            raw = texts_as_bytes(b.column("text"))
            n = []
            for lo, hi in chunks(raw):
                n += words.counts([t.decode() for t in raw[lo:hi]], table.value)
            yield pa.RecordBatch.from_arrays([b.column("doc_id").cast(pa.int64()), pa.array(list(map(len, raw)), pa.int64()), pa.array(n, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4096 tokens."""
    counted = count_tokens(read_table(spark, folder, "documents"), tokenizer_file(PIECES))
    return counted.withColumn("over_limit", F.col("n_tokens") > LIMIT)
