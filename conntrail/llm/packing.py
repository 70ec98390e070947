"""Best-fit packing of tokenized documents into fixed-length sequences.

Documents are tokenized where they lie; only the lengths of their pieces move.
Pieces are dealt into groups of bounded size, and each group is packed by
bounded-space best-fit: a fixed number of open sequences, kept in a bitset by
free space. A piece goes to the fullest open sequence that still holds it;
when none does and all are in use, the fullest is closed.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from conntrail.storage import materialize

LENGTH = 4096
END = 1
OPEN = 4096
GROUP_SEQUENCES = 16384
GROUP_PIECES = 500_000
_CACHED_WORDS = 1_000_000  # per Python worker; only speed depends on it


class WordTokens:
    """Token ids of texts as little-endian 32-bit bytes, word by word.

    The tokenizer drops white space and never joins characters across it, so
    a text's ids are its words' ids in a row, and frequent words are encoded once.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.encoder = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}
        # A word of one token stands between others when many are encoded at once.
        singles = ((mark, self._ids(mark)) for mark in "|~^_")
        self.mark, self.mark_ids = next(((mark, ids) for mark, ids in singles if len(ids) == 4), (None, b""))

    def _ids(self, word: str) -> bytes:
        return np.array(self.encoder.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def _learn(self, words: list[str]) -> None:
        """Encode new words, many to a text, as each text has a cost of its own."""
        plain = [word for word in words if self.mark is not None and self.mark not in word]
        groups = [plain[at : at + 100] for at in range(0, len(plain), 100)]
        texts = [f" {self.mark} ".join(group) for group in groups]
        for group, code in zip(groups, self.encoder.encode_batch_fast(texts, add_special_tokens=False), strict=True):
            ids = np.array(code.ids, "<u4")
            ends, ids, start = (4 * np.flatnonzero(ids == np.frombuffer(self.mark_ids, "<u4")[0])).tolist(), ids.tobytes(), 0
            for word, end in zip(group, [*ends, len(ids)], strict=True):
                self.known[word] = ids[start:end]
                start = end + 4
        for word in words if self.mark is None else [word for word in words if self.mark in word]:
            self.known[word] = self._ids(word)

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [text.replace("\n", " ").split(" ") for text in texts]
        known = self.known
        if len(known) > _CACHED_WORDS:
            known.clear()
        new = list(set().union(*split).difference(known))
        for at in range(0, len(new), 10_000):
            self._learn(new[at : at + 10_000])
        return [b"".join(map(known.__getitem__, words)) for words in split]


@cache
def _word_tokens(path: str) -> WordTokens:
    """One encoder per Python worker, so that later tasks find frequent words encoded."""
    return WordTokens(path)


def tokenize(documents: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """Pieces of at most ``length`` tokens: key, piece, start, length, ids_crc32.

    Every document ends with the END token; NULL text counts as empty and
    leaves that token alone. Only documents above ``length`` are cut.
    """
    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        words = _word_tokens(tokenizer)
        end = np.array([END], "<u4").tobytes()
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at : at + 500]
                rows = []
                for row, ids in enumerate(words.encode(part["text"].tolist())):
                    ids += end
                    for piece, start in enumerate(range(0, len(ids), 4 * length)):
                        cut = ids[start : start + 4 * length]
                        rows.append((row, piece, start // 4, len(cut) // 4, zlib.crc32(cut)))
                out = pd.DataFrame(rows, columns=["row", "piece", "start", "length", "ids_crc32"])
                out.insert(0, "key", part["key"].array[out.pop("row").to_numpy()])
                yield out

    rows = documents.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInPandas(pieces, f"key {kind}, piece int, start long, length long, ids_crc32 long")


def best_fit(lengths: list[int], length: int = LENGTH, open_bins: int = OPEN) -> tuple[list[int], list[int]]:
    """For each piece in turn its sequence and its offset there."""
    bins: list[list[int]] = [[] for _ in range(length + 1)]  # open sequences by free space
    mask, opened, made = 0, 0, 0  # bit f: some open sequence has f tokens free
    where, offsets = [], []
    for size in lengths:
        fits = mask >> size
        if fits:
            free = size + (fits & -fits).bit_length() - 1
            home = bins[free].pop()
            opened -= 1
            if not bins[free]:
                mask ^= 1 << free
        else:
            free, home = length, made
            made += 1
        where.append(home)
        offsets.append(length - free)
        free -= size
        if free:
            if opened == open_bins:  # close the fullest
                fullest = (mask & -mask).bit_length() - 1
                bins[fullest].pop()
                opened -= 1
                if not bins[fullest]:
                    mask ^= 1 << fullest
            mask |= 1 << free
            bins[free].append(home)
            opened += 1
    return where, offsets


def pack(pieces: DataFrame, length: int = LENGTH, open_bins: int = OPEN) -> DataFrame:
    """Add sequence_id and offset to pieces, as few sequences as best-fit finds.

    Every piece is placed once, sequences hold at most ``length`` tokens
    without gaps, and repeated rows are placed apart. An empty table stays empty.
    """
    # Stored rows are numbered alike in every retry, which keeps groups stable;
    # numbering, not keys, deals them, so repeated keys do not crowd one group.
    stored = materialize(pieces, "pieces")
    tokens, count = stored.agg(F.sum("length"), F.count(F.lit(1))).first()
    groups = max(-(-(tokens or 0) // (length * GROUP_SEQUENCES)), -(-count // GROUP_PIECES), 1)

    def place(group: pd.DataFrame) -> pd.DataFrame:
        # Long pieces first, so that the short ones fill what is left.
        group = group.sort_values(["length", "row"], ascending=[False, True])
        where, offsets = best_fit(group["length"].tolist(), length, open_bins)
        out = group.drop(columns=["row"])
        out["sequence_id"] = np.array(where, "int64") + (group["part"].to_numpy("int64") << 32)
        out["offset"] = np.array(offsets, "int64")
        return out.drop(columns=["part"])

    numbered = stored.withColumn("row", F.monotonically_increasing_id())
    dealt = numbered.withColumn("part", F.pmod(F.xxhash64("row"), F.lit(groups)))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in stored.schema) + ", sequence_id long, offset long"
    return dealt.groupBy("part").applyInPandas(place, schema)
