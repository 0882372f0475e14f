"""Token counts of whole texts under a byte-level byte-pair vocabulary.

Only the number of tokens is wanted, so no token ids are looked up.  A word
starts as one symbol per byte, held in a linked list; a heap gives the
adjacent pair of lowest merge rank again and again, and the two symbols become
one.  The count is the number of bytes less the number of merges.  Words recur,
so each worker remembers the counts of the words it has seen.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, functions as F

from hourscope.session import ship_package

#: How byte-level vocabularies of this family split text before merging.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Characters on which all Unicode versions agree; other texts are split by the tokenizer library itself.
_SETTLED = regex.compile(r"[\x00-ӿ‐-⁤]*+")
#: Word counts a worker remembers; it starts anew beyond that.
REMEMBERED_WORDS = 1_000_000


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(rest)) for b in range(256)]


class MergeCounter(dict):
    """Maps a word to its number of tokens; unknown words are counted when asked for."""

    def __init__(self, tokenizer_file: str):
        super().__init__()
        with open(tokenizer_file, encoding="utf-8") as f:
            spec = json.load(f)
        pairs = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
        self.symbols = byte_symbols()
        special = [t["content"] for t in spec["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None
        self.words = regex.compile(WORD_PATTERN)
        self.file = tokenizer_file
        self.library = None

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        count = self[word] = self.merged_length(word.encode("utf-8"))
        return count

    def merged_length(self, word: bytes) -> int:
        """Tokens of one word."""
        symbols = [self.symbols[b] for b in word]
        rank = self.ranks.get
        heap = [(r, i) for i in range(len(symbols) - 1) if (r := rank((symbols[i], symbols[i + 1]))) is not None]
        if not heap:
            return len(symbols)
        heapq.heapify(heap)
        size = len(symbols)
        after, before, merges = list(range(1, size + 1)), list(range(-1, size - 1)), 0
        while heap:
            r, i = heapq.heappop(heap)
            j = after[i]
            if symbols[i] is None or j >= size or rank((symbols[i], symbols[j])) != r:
                continue  # one of the two has been merged meanwhile
            symbols[i] += symbols[j]
            symbols[j] = None
            merges += 1
            after[i] = k = after[j]
            if k < size:
                before[k] = i
                if (r := rank((symbols[i], symbols[k]))) is not None:
                    heapq.heappush(heap, (r, i))
            h = before[i]
            if h >= 0 and (r := rank((symbols[h], symbols[i]))) is not None:
                heapq.heappush(heap, (r, h))
        return size - merges

    def split(self, text: str) -> list[str]:
        if text.isascii() or _SETTLED.fullmatch(text):
            return self.words.findall(text)
        if self.library is None:
            from tokenizers import Tokenizer
            self.library = Tokenizer.from_file(self.file).pre_tokenizer
        return [text[a:b] for _, (a, b) in self.library.pre_tokenize_str(text)]

    def count(self, text: str) -> int:
        """Tokens of a whole text; a special string in it is one token."""
        if self.special is None or not self.special.search(text):
            return sum(map(self.__getitem__, self.split(text)))
        parts = self.special.split(text)
        return len(parts) - 1 + sum(sum(map(self.__getitem__, self.split(p))) for p in parts)


_counters: dict[str, MergeCounter] = {}


def count_tokens(docs: DataFrame, tokenizer_file: str | None = None, limit: int = 1024,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Bytes and tokens of every text, and whether it has more than ``limit`` tokens.

    ``tokenizer_file`` is the JSON file of a byte-level vocabulary, by default
    byte_bpe_50k.json in the folder TOKENIZER_DIR.  Returns one row per input
    row: the id, n_bytes, n_tokens, over_limit.  Null and empty texts have
    no tokens; null ids and repeated rows are kept; other columns are left out.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if path not in _counters:
            _counters[path] = MergeCounter(path)
        counter = _counters[path]
        for batch in batches:
            counts = [counter.count(text.as_py() or "") for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64())], ["id", "n_tokens"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # The text stays in the JVM for its length: bytes are counted before Python runs.
    kind = source.schema["id"].dataType.simpleString()
    sized = source.select(F.struct("id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes")).alias("id"), "text")
    counted = sized.mapInArrow(run, f"id struct<id:{kind},n_bytes:bigint>, n_tokens bigint")
    return counted.select(F.col("id.id").alias(id_col), F.col("id.n_bytes").alias("n_bytes"), "n_tokens",
                          (F.col("n_tokens") > limit).alias("over_limit"))
