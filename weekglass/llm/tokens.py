"""Turning texts into token ids inside a task."""

import os
from functools import lru_cache
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# About 80 MB in each Python worker.
MAX_REMEMBERED_WORDS = 1_500_000
_TOKEN_IDS_TYPE = pa.large_list(pa.uint32())
_WORDS_PER_CALL = 64
_SEPARATOR = "^"
# Words joined by every kind of ASCII white space, to see whether a tokenizer lets any of it show in the ids.
_PROBE_TEXT = " It's a\ttest,\n\nof  12 words.\r\n'll \x0bé\x0c(x) - Σ "


class Encoder:
    """Gives exactly the ids of a `tokenizers` tokenizer, without added special tokens.

    If the tokenizer drops white space, a text's ids are those of its words in a row. The common words
    are then encoded once and looked up afterwards, which is several times faster.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        whole, self._separator, *parts = self._ids_of(
            [_PROBE_TEXT, _SEPARATOR, *_PROBE_TEXT.split()]
        )
        self.by_word = whole == [token for part in parts for token in part]
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)
        self._uses = np.zeros(0, np.int64)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text, none of which may be null."""
        if self.by_word:
            split = pc.ascii_split_whitespace(texts.cast(pa.large_string()))
            encoded = self._look_up(split.flatten())
            bounds = encoded.offsets.take(split.offsets)
        else:
            encoded = pa.array(self._ids_of(texts.to_pylist()), _TOKEN_IDS_TYPE)
            bounds = encoded.offsets
        return np.split(encoded.flatten().to_numpy(), bounds.to_numpy()[1:-1])

    def _look_up(self, words: pa.Array) -> pa.Array:
        if len(self._words) > MAX_REMEMBERED_WORDS:
            self._forget_rare_words()
        coded = words.dictionary_encode()
        # The known words are looked up among these, which are fewer and so cheaper to hash.
        codes = pc.index_in(self._words, value_set=coded.dictionary)
        places = np.full(len(coded.dictionary), -1)
        places[codes.drop_null()] = np.flatnonzero(codes.is_valid())
        if len(new := coded.dictionary.filter(places < 0)):
            places[places < 0] = len(self._words) + np.arange(len(new))
            self._ids = pa.concat_arrays(
                [self._ids, self._encode_words(new.to_pylist())]
            )
            self._words = pa.concat_arrays([self._words, new])
            self._uses = np.pad(self._uses, (0, len(new)))
        self._uses[places] += np.bincount(coded.indices)
        return self._ids.take(places).take(coded.indices)

    def _encode_words(self, words: list[str]) -> pa.Array:
        """A call costs more than a word, so words go in as one text and are told apart by a separator's id."""
        ids, lengths = [], []
        for some in batched(words, _WORDS_PER_CALL):
            (joined,) = np.array(
                self._ids_of([f" {_SEPARATOR} ".join([*some, ""])]), np.uint32
            )
            ends = (
                np.flatnonzero(joined == self._separator)
                if len(self._separator) == 1
                else []
            )
            if len(ends) == len(some):
                ids.append(joined[joined != self._separator])
                lengths.append(np.diff(ends, prepend=-1) - 1)
            else:
                each = self._ids_of(list(some))
                ids.append(np.fromiter(chain(*each), np.uint32))
                lengths.append(list(map(len, each)))
        return pa.LargeListArray.from_arrays(
            np.concatenate([[0], *lengths]).cumsum(), np.concatenate(ids)
        )

    def _ids_of(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def _forget_rare_words(self) -> None:
        kept = np.argpartition(-self._uses, MAX_REMEMBERED_WORDS // 2)[
            : MAX_REMEMBERED_WORDS // 2
        ]
        self._words, self._ids, self._uses = (
            self._words.take(kept),
            self._ids.take(kept),
            self._uses[kept],
        )


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> Encoder:
    """The encoder that the tasks of one Python worker share. It keeps to the one core that a task is given."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)
