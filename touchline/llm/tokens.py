"""Token ids of texts, and token counts through worker caches of words.

The counting tokenizer splits a text before a space that follows a character other
than white space, so the tokens of a text are those of its words, taken one by one.
A worker keeps the words it has met, and asks the tokenizer only about new ones.
Where white space meets white space this doesn't hold: such texts go to the
tokenizer whole.
"""

from __future__ import annotations

import json
import os

from touchline.llm.common import WORKER_CACHES

WORDS_KEPT = 600_000
BYTE_LEVEL = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file below the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _loose(word: str) -> bool:
    """Whether a word touches white space at its ends, which ties it to its neighbours."""
    return not word or word[0].isspace() or word[-1].isspace()


class ByteIds:
    """Token ids of texts under a byte-level vocabulary file of the tokenizers
    library whose ids follow the order of its merges.  The tiktoken library gives the
    same ids in a fraction of the time, and needs no cache."""

    # How byte-level vocabularies cut a text into words.
    PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

    def __init__(self, path: str):
        from tiktoken import Encoding

        with open(path, encoding="utf-8") as f:
            file = json.load(f)
        added = {t["content"]: t["id"] for t in file["added_tokens"]}
        # bytes that print stand for themselves in the file, others for signs from 256 on
        shown = [b for b in range(256) if chr(b).isprintable() and b not in (32, 160, 173)]
        signs = {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in shown)}
        ranks = {bytes(map(signs.get, piece)): i for piece, i in file["model"]["vocab"].items() if piece not in added}
        self.encoding = Encoding(path, pat_str=self.PATTERN, mergeable_ranks=ranks, special_tokens=added)

    def ids(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit numbers."""
        return self.encoding.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()


class WordLengths:
    """Token counts of texts (a model file of the sentencepiece library).

    `frequent` is the table of common words that every worker receives; other
    words are encoded once by a worker and kept by it.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        self.known: dict[str, int] = {}

    def measure(self, texts: list[str]) -> list[int]:
        return [len(x) for x in self.model.encode(texts, num_threads=1)] if texts else []

    def counts(self, texts: list[str], frequent: dict[str, int]) -> list[int]:
        split = [t.split(" ") for t in texts]
        new = set().union(*split).difference(frequent, self.known)
        if len(self.known) + len(new) > WORDS_KEPT:
            self.known.clear()
            new = set().union(*split).difference(frequent)
        words = [w for w in new if not _loose(w) and "▁" not in w]
        self.known.update(zip(words, self.measure(words)))
        out = []
        for text, w in zip(texts, split):
            rare = self.known
            found = [frequent[x] if x in frequent else rare.get(x, -1) for x in w]
            out.append(self.measure([text])[0] if -1 in found else sum(found))
        return out


def loaded(kind: type, path: str):
    """The worker's one tokenizer of a kind and file, with its cache."""
    if (kind, path) not in WORKER_CACHES:
        WORKER_CACHES[kind, path] = kind(path)
    return WORKER_CACHES[kind, path]
