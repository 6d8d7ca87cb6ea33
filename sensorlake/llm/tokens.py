"""Token ids and token counts of whole texts, by the tokenizer file's own library."""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.common import read_table, text_column, text_slices

# A byte-level tokenizer never joins what stands before a space with the space
# and a visible character after it, so texts are cut there.
CUT = re.compile(r" (?=\S)")
SPACE_RUN = r" [\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

# New pieces are encoded many to a text, and few such texts at a time, as the
# library's results are large.
PIECES_IN_A_TEXT = 1000
TEXTS_AT_ONCE = 50
# Pieces remembered, and bytes of these with their ids; beyond, all are forgotten.
REMEMBERED = 1_000_000
REMEMBERED_BYTES = 64_000_000


def default_tokenizer(name: str = "byte_bpe_50k.json") -> str:
    """A file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class PieceEncoder:
    """Encodes texts piece by piece; pieces seen before are not encoded again."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        before = self.tokenizer.pre_tokenizer
        added = self.tokenizer.get_added_tokens_decoder()
        self.cuts = (
            self.tokenizer.normalizer is None
            and type(before).__name__ == "ByteLevel"
            and not before.add_prefix_space
            and not any(x.lstrip or x.rstrip or x.single_word or " " in x.content for x in added.values())
        )
        # Bytes that each id stands for: a byte-level token has one character for each.
        vocabulary = self.tokenizer.get_vocab()
        self.widths = np.zeros(max(vocabulary.values(), default=0) + 1, np.int64)
        for token, i in vocabulary.items():
            self.widths[i] = len(added[i].content.encode()) if i in added else len(token)
        self._forget()

    def _forget(self) -> None:
        self.known = pa.array([], pa.large_string())
        self.lengths = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _encoded(self, pieces: pa.Array, joined: int) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids of each piece, and all ids.

        The first ``joined`` pieces begin at safe places, so they are encoded
        many to a text; where each ends is known by its bytes.
        """
        offsets = np.frombuffer(pieces.buffers()[1], np.int64, len(pieces) + 1, pieces.offset * 8)
        starts = offsets[np.concatenate([np.arange(0, joined, PIECES_IN_A_TEXT), np.arange(joined, len(offsets))])]
        texts = pa.Array.from_buffers(pieces.type, len(starts) - 1, [None, pa.py_buffer(starts), pieces.buffers()[2]])
        found = [np.zeros(0, np.uint32)]
        for i in range(0, len(texts), TEXTS_AT_ONCE):
            some = texts.slice(i, TEXTS_AT_ONCE).to_pylist()
            found += [np.array(x.ids, np.uint32) for x in self.tokenizer.encode_batch_fast(some, add_special_tokens=False)]
        ids = np.concatenate(found)
        if not joined:
            return np.fromiter(map(len, found[1:]), np.int64, len(texts)), ids
        ends = np.concatenate([[0], np.cumsum(self.widths[ids])])
        last = np.searchsorted(ends, offsets - offsets[0])
        if last[-1] != len(ids) or (ends[last] != offsets - offsets[0]).any():
            return self._encoded(pieces, 0)
        return np.diff(last), ids

    def _places(self, pieces: pa.Array, joined: int = 0) -> np.ndarray:
        """Where each piece stands in ``lengths``; the first ``joined`` begin with a space."""
        if len(self.known) > REMEMBERED or self.known.nbytes + self.ids.nbytes > REMEMBERED_BYTES:
            self._forget()
        at = pc.index_in(pieces, value_set=self.known).fill_null(-1).to_numpy().astype(np.int64)
        new = np.flatnonzero(at < 0)
        if len(new):
            at[new] = len(self.known) + np.arange(len(new))
            added = pieces.take(pa.array(new))
            lengths, ids = self._encoded(added, int(np.searchsorted(new, joined)))
            self.known = pa.concat_arrays([self.known, added])
            self.lengths, self.ids = np.concatenate([self.lengths, lengths]), np.concatenate([self.ids, ids])
        return at

    def _pieces(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Places of all pieces in order, and each text's first piece."""
        if not self.cuts:
            return self._places(texts), np.arange(len(texts) + 1)
        if pc.any(pc.match_substring_regex(texts, SPACE_RUN)).as_py():
            parts = pa.array([CUT.split(x) for x in texts.to_pylist()], pa.large_list(pa.large_string()))
        else:
            parts = pc.split_pattern(texts, " ")
        bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(parts).to_numpy(zero_copy_only=False))]).astype(np.int64)
        flat = parts.flatten()
        coded = flat.dictionary_encode()
        codes = coded.indices.to_numpy().astype(np.int64)
        starts = bounds[:-1]
        firsts = flat.take(pa.array(starts))
        codes[starts] = len(coded.dictionary) + np.arange(len(starts))
        later = pc.binary_join_element_wise(pa.scalar("", coded.dictionary.type), coded.dictionary, pa.scalar(" ", coded.dictionary.type))
        return self._places(pa.concat_arrays([later, firsts]), len(later))[codes], bounds

    def count(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text."""
        places, bounds = self._pieces(texts)
        total = np.concatenate([[0], np.cumsum(self.lengths[places])])
        return np.diff(total[bounds])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and where each text's begin."""
        places, bounds = self._pieces(texts)
        starts, lengths = np.cumsum(self.lengths) - self.lengths, self.lengths[places]
        total = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.ids[np.repeat(starts[places] - total[:-1], lengths) + np.arange(total[-1])]
        return ids, total[bounds]


@lru_cache(maxsize=2)
def encoder(path: str) -> PieceEncoder:
    return PieceEncoder(path)


@lru_cache(maxsize=2)
def sentence_pieces(path: str):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=path)


def token_count(text: Column | str, tokenizer: str) -> Column:
    """Number of tokens of each whole text; null counts as empty.

    ``tokenizer`` is a ``.json`` file of the tokenizers library or a ``.model``
    file of sentencepiece, at the same path on every machine.  No begin, end or
    other tokens are added, and special strings inside a text are read as the
    library reads them.  Texts are encoded in batches of about equal bytes and
    byte-level ones in pieces that begin at safe places, so a very long text
    needs no more memory than its length.
    """

    def lengths(texts: pa.Array) -> pa.Array:
        found = [np.zeros(0, np.int64)]
        for _, part in text_slices(text_column(texts)):
            if tokenizer.endswith(".model"):
                found.append(np.array([len(x) for x in sentence_pieces(tokenizer).encode(part.to_pylist(), num_threads=1)], np.int64))
            else:
                found.append(encoder(tokenizer).count(part))
        return pa.array(np.concatenate(found))

    return F.arrow_udf(lengths, "long")(text)


def document_token_counts(spark: SparkSession, base: str, tokenizer: str | None = None, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more tokens than ``limit``."""
    docs = read_table(spark, base, "documents")
    return docs.select(
        "doc_id",
        F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
        token_count("text", tokenizer or default_tokenizer()).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)
