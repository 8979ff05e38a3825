"""Exact token counts of whole texts, huge ones included.

A huge text is encoded in overlapping chunks. Two neighbouring chunks are joined
where both begin a new piece at the same character, away from the ends of both:
the tokenizer splits text into pieces from left to right and looks only ahead,
so from such a boundary on both chunks would go on alike. If an overlap holds
no such boundary, it is widened.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

CHUNK_CHARS = 1 << 16
OVERLAP_CHARS = 1 << 10
# No boundary this near to a chunk's end counts: a piece or special token might be cut there.
MARGIN_CHARS = 64
MOST_REMEMBERED = 400_000
# White space of the Unicode standard.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_PIECES = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")


def _boundaries(encoding, start: int) -> tuple[np.ndarray, np.ndarray]:
    """Characters at which a chunk that begins at ``start`` has a new piece, and how many tokens precede each."""
    pieces = np.array([-1 if w is None else w for w in encoding.word_ids])
    begins = np.array([b for b, _ in encoding.offsets], np.int64)
    new = np.flatnonzero(np.append(True, pieces[1:] != pieces[:-1])) if len(pieces) else np.zeros(0, np.int64)
    return begins[new] + start, new


def count_spliced(tokenizer: Tokenizer, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
    """Number of tokens of a text, encoded in overlapping chunks; equals that of encoding it at once."""
    start, end = 0, min(chunk, len(text))
    current = tokenizer.encode(text[:end], add_special_tokens=False)
    counted, skipped = 0, 0
    while end < len(text):
        wide = overlap
        while True:
            begin = max(start, end - wide)
            stop = min(len(text), begin + max(chunk, 2 * wide))
            following = tokenizer.encode(text[begin:stop], add_special_tokens=False)
            left, tokens_left = _boundaries(current, start)
            right, tokens_right = _boundaries(following, begin)
            common = np.intersect1d(left[tokens_left >= skipped], right)
            common = common[(common > begin + MARGIN_CHARS) & (common < end - MARGIN_CHARS)]
            if len(common):
                at = common[-1]
                counted += int(tokens_left[np.searchsorted(left, at)]) - skipped
                skipped = int(tokens_right[np.searchsorted(right, at)])
                break
            if begin == start:
                # The next chunk begins where this one does and reaches further: it takes this one's place.
                break
            wide *= 2
        current, start, end = following, begin, stop
    return counted + len(current.ids) - skipped


class TokenCounter:
    """Counts tokens text by text and remembers the counts of recurring pieces.

    Pieces run to the next white space. The tokenizer must be a byte-level one
    that never joins characters across the start of such a piece. Texts that hold
    the name of a special token are encoded whole, as it changes the pieces around it.
    """

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_padding()
        tokenizer.no_truncation()
        self.tokenizer = tokenizer
        self.special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, int] = {}

    def _whole(self, text: str) -> bool:
        return len(text) > CHUNK_CHARS or any(s in text for s in self.special)

    def count(self, texts: list[str]) -> Iterator[int]:
        pieces = [None if self._whole(t) else Counter(_PIECES.findall(t)) for t in texts]
        new = list({p for found in pieces if found for p in found if p not in self.known})
        if len(self.known) + len(new) > MOST_REMEMBERED:
            self.known.clear()
            new = list({p for found in pieces if found for p in found})
        self.known.update(zip(new, (len(e.ids) for e in self.tokenizer.encode_batch_fast(new, add_special_tokens=False))))
        for text, found in zip(texts, pieces):
            yield count_spliced(self.tokenizer, text) if found is None else sum(self.known[p] * n for p, n in found.items())


def count_tokens(documents: DataFrame, tokenizer_file: str, limit: int = 512, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokens of every whole text as the byte-level tokenizer in a JSON file gives them.

    Returns ``id``, ``n_bytes``, ``n_tokens`` and ``over_limit``. No tokens are added; a
    special token's name inside a text is that token. A null text is empty. The file is
    read once and sent to the executors.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = documents.sparkSession.sparkContext.broadcast(f.read())

    def compute(batches):
        counter = TokenCounter(Tokenizer.from_str(definition.value))
        for batch in batches:
            texts = batch.column(2)
            counts = []
            for k in range(0, len(texts), 256):
                counts += counter.count([t or "" for t in texts.slice(k, 256).to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(counts, pa.int64())], ["id", "n_bytes", "n_tokens"])

    rows = documents.select(F.col(id).alias("id"), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"), F.col(text).alias("text"))
    counted = rows.mapInArrow(compute, f"id {rows.dtypes[0][1]}, n_bytes long, n_tokens long")
    return counted.select(F.col("id").alias(id), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
