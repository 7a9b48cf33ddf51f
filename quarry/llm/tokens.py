"""Token ids of whole texts, encoded on executors in Arrow batches.

Most words of a corpus repeat, so each Python worker keeps the ids of words it has
met.  A text may be cut before any single space that a non-space character follows:
the byte-level split pattern always starts a new piece there, so ids of the parts,
joined, are the ids of the text.  Special tokens that a text spells out get their
own ids, as the library gives them.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A space before further white space, or at the end: such texts are encoded in one piece.
_ODD_SPACE = r" [\s\x{0B}\x{85}\p{Z}]| $"
_SLICE_BYTES = 4 << 20
# Words a worker remembers; beyond it starts afresh.  Bounds memory, not results.
_REMEMBERED = 800_000


def default_tokenizer() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class TextEncoder:
    """Encodes Arrow string arrays with a byte-level BPE file of the ``tokenizers`` library."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one Spark task, one core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        vocabulary = self._tokenizer.get_vocab()
        self._opens_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self._opens_word[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True
        self._known: dict[str, bytes] = {"": b""}

    def _direct(self, texts: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, dtype="<u4").tobytes() for e in found]

    def _after_space(self, words: list[str]) -> list[bytes]:
        """Ids of each word with a space before it."""
        known = self._known
        if len(known) > _REMEMBERED:
            known.clear()
            known[""] = b""
        new = [w for w in words if w not in known]
        groups = [new[i:i + 1000] for i in range(0, len(new), 1000)]
        lines = self._tokenizer.encode_batch_fast([" " + " ".join(g) for g in groups], add_special_tokens=False)
        for group, line in zip(groups, lines):
            ids = np.array(line.ids, dtype="<u4")
            starts = np.flatnonzero(self._opens_word[ids]) * 4
            if len(starts) == len(group):
                raw, at = ids.tobytes(), [*starts.tolist(), ids.nbytes]
                known.update(zip(group, map(raw.__getitem__, map(slice, at, at[1:]))))
            else:
                known.update(zip(group, self._direct([" " + w for w in group])))
        return [known[w] for w in words]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and the offsets at which each text's ids start (one more than texts)."""
        odd = pc.match_substring_regex(texts, _ODD_SPACE)
        words = pc.split_pattern(pc.if_else(odd, "", texts), " ")
        bounds = words.offsets.to_numpy() - words.offsets[0].as_py()
        flat = words.flatten()
        coded = flat.dictionary_encode()
        which = coded.indices.to_numpy().astype(np.int64)
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()  # ten times faster than to_pylist
        which[bounds[:-1]] = len(distinct) + np.arange(len(texts))
        firsts = pc.if_else(odd, texts, flat.take(pa.array(bounds[:-1]))).to_pylist()
        parts = self._after_space(distinct) + self._direct(firsts)
        sizes = np.fromiter(map(len, parts), dtype=np.int64, count=len(parts)) // 4
        pool = np.frombuffer(b"".join(parts), dtype="<u4")
        taken = sizes[which]
        ends = np.cumsum(taken)
        source = (np.cumsum(sizes) - sizes)[which] - (ends - taken)
        ids = pool[np.repeat(source, taken) + np.arange(ends[-1])]
        return ids, np.concatenate([[0], ends])[bounds]


@functools.cache
def encoder(path: str) -> TextEncoder:
    """One encoder per Python worker and tokenizer file."""
    return TextEncoder(path)


def encoded(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of the batches with their ``text`` column's ids and offsets; a null text is empty."""
    for batch in batches:
        texts = batch.column("text").cast(pa.large_string()).fill_null("")
        done = 0
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)) if len(texts) else []
        while done < batch.num_rows:
            floor = ends[done - 1] if done else 0
            stop = max(done + 1, int(np.searchsorted(ends, floor + _SLICE_BYTES, side="right")))
            ids, offsets = encoder(path).encode(texts.slice(done, stop - done))
            yield batch.slice(done, stop - done), ids, offsets
            done = stop


def with_end(ids: np.ndarray, offsets: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same texts with ``end_id`` after each."""
    return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
