"""Synthetic test data: random text generators, edge cases and corpus table helpers."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

SYLLABLES = ["ka", "lo", "mi", "ne", "Tu", "ré", "ßo", "ña", "st", "жи", "or", "ve"]
TOXIC_WORDS = ["grubnik", "snarfel", "blorg", "fizzwit", "dreck", "mulch"]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  WORDS",
    "?!",
    "no\u00a0break\u2028 \x00 \x1c \x85 İstanbul ΣΟΦΟΣ e\u0301 🙂🙂 漢字 it's   \n\n x",
]
SCHEMAS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    },
    "labels": {"doc_id": pa.int64(), "toxic": pa.int32()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "pages": {"page_id": pa.int64(), "url": pa.string()},
}


class TextGenerator(random.Random):
    def words(self, count):
        return [
            "".join(self.choices(SYLLABLES, k=self.randint(1, 4))) for _ in range(count)
        ]

    def line(self, n_words=12):
        return " ".join(self.words(n_words))

    def text(self, n_lines=5):
        return "\n".join(self.line(self.randint(8, 25)) for _ in range(n_lines))

    def insulting(self):
        words = self.words(60) + self.sample(TOXIC_WORDS, 3)
        self.shuffle(words)
        return " ".join(words)

    def misspelt(self, text, edits=1):
        for _ in range(edits):
            pos = self.randrange(len(text) + 1)
            text = (
                text[:pos]
                + self.choice(["", "x", "é", "🙂"])
                + text[pos + self.randint(0, 1) :]
            )
        return text


def table(name, rows):
    """Build an Arrow table with the named schema, filling missing columns with nulls."""
    column_types = SCHEMAS[name]
    return pa.Table.from_pylist(
        [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
    )


def create_df(spark, rows, name="documents"):
    return spark.createDataFrame(table(name, rows))


def write_corpus(corpus_dir, **tables):
    for name in SCHEMAS:
        pq.write_table(
            table(name, tables.get(name, [])), f"{corpus_dir}/{name}.parquet"
        )
    return str(corpus_dir)
