"""Licence names and licence wordings in documents.

All names and wordings together form one suffix automaton over words.  Reading a
text through it gives, at every word, the longest run of words ending there that
also stands in some wording.  Names are found on the way.  Long runs that follow
each other in a wording are chained, so a licence is recognised although words in it
were changed, left out or added.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipwright.llm.license_texts import FINER_NAMES, NAMES, TEXTS

#: Fewest words of a run that counts towards a wording.
LEAST_RUN = 5
#: Most words between two runs of one chain.
GAP = 50
#: Share of a wording that must be covered for its label.
LEAST_COVER = 0.6
#: The score of a text that names a licence and quotes none.
NAMED_SCORE = 0.5
#: Bytes of text split into words at once, and rows handed on at once.
BLOCK = 1 << 20
SLICE = 1024

#: Letters, digits and all other than ASCII belong to words.
WORD_BYTES = bytes(
    b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256)
)


def split_words(text: bytes) -> Iterator[list[bytes]]:
    """The lower-case words of a text, in blocks."""
    at = 0
    while at < len(text):
        end = at + BLOCK
        while end < len(text) and WORD_BYTES[text[end]] != 32:
            end += 1
        yield text[at:end].translate(WORD_BYTES).split()
        at = end


class Automaton:
    """A suffix automaton of several word sequences.

    State 0 is the empty run.  `longest[s]` is the length of the longest run of state
    `s`, `link[s]` the state of its longest ending that occurs in more places, and
    `places[s]` lists where its runs end, as pairs of sequence and word number.
    """

    def __init__(self, sequences: list[list[int]]):
        self.steps: list[dict[int, int]] = [{}]
        self.longest, self.link = [0], [-1]
        ends = defaultdict(list)
        for number, sequence in enumerate(sequences):
            state = 0
            for at, word in enumerate(sequence, 1):
                state = self._extend(state, word)
                ends[state].append((number, at))
        self.places: list[list[tuple[int, int]]] = [[] for _ in self.steps]
        for state in sorted(range(len(self.steps)), key=self.longest.__getitem__, reverse=True):
            self.places[state] += ends[state]
            if self.link[state] > 0:
                self.places[self.link[state]] += self.places[state]

    def _state(self, longest: int, link: int, steps: dict[int, int]) -> int:
        self.longest.append(longest)
        self.link.append(link)
        self.steps.append(steps)
        return len(self.steps) - 1

    def _split(self, state: int, word: int) -> int:
        """The state of the run one longer than `state`'s, parted from longer runs."""
        target = self.steps[state][word]
        if self.longest[target] == self.longest[state] + 1:
            return target
        part = self._state(self.longest[state] + 1, self.link[target], dict(self.steps[target]))
        self.link[target] = part
        while state >= 0 and self.steps[state].get(word) == target:
            self.steps[state][word] = part
            state = self.link[state]
        return part

    def _extend(self, last: int, word: int) -> int:
        if word in self.steps[last]:
            return self._split(last, word)
        new = self._state(self.longest[last] + 1, 0, {})
        while last >= 0 and word not in self.steps[last]:
            self.steps[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def find(self, sequence: list[int]) -> int:
        state = 0
        for word in sequence:
            state = self.steps[state][word]
        return state


class Scanner:
    """Finds names and wordings, given as mappings to labels, in texts."""

    def __init__(self, names: dict[str, str], texts: dict[str, str]):
        self.numbers: dict[bytes, int] = {}
        number = lambda text: [
            self.numbers.setdefault(word, len(self.numbers))
            for words in split_words(text.encode()) for word in words
        ]
        named = [(name, number(name)) for name in names]
        self.labels = list(texts)
        wordings = [number(text) for text in texts.values()]
        self.sizes = [len(wording) for wording in wordings]
        self.automaton = Automaton(wordings + [words for _, words in named])
        # Every state knows the names that its runs end with, longest first.
        own = defaultdict(list)
        for name, words in named:
            own[self.automaton.find(words)].append((len(words), name))
        self.named: list[list[tuple[int, str]]] = [[] for _ in self.automaton.steps]
        for state in sorted(range(len(self.named)), key=self.automaton.longest.__getitem__):
            if state:
                self.named[state] = own[state] + self.named[self.automaton.link[state]]

    def runs(self, text: bytes) -> Iterator[tuple[int, int, int, bool]]:
        """For every word that ends a run: the number of words up to there, the run's
        length and state, and whether the run goes no further.  The last yield has
        length 0 and tells the number of all words."""
        steps, longest, link = self.automaton.steps, self.automaton.longest, self.automaton.link
        before, state, length = 0, 0, 0
        for words in split_words(text):
            found = np.fromiter(
                (self.numbers.get(word, -1) for word in words), np.int64, len(words)
            )
            previous = -1
            for at in np.flatnonzero(found >= 0).tolist():
                if at != previous + 1 and length:
                    yield before + previous + 1, length, state, True
                    state = length = 0
                word = int(found[at])
                if length and word not in steps[state]:
                    yield before + at, length, state, True
                    while state > 0 and word not in steps[state]:
                        state = link[state]
                    length = longest[state]
                state = steps[state].get(word, 0)
                length = length + 1 if state else 0
                if length:
                    yield before + at + 1, length, state, False
                previous = at
            if previous + 1 != len(words) and length:
                yield before + previous + 1, length, state, True
                state = length = 0
            before += len(words)
        if length:
            yield before, length, state, True
        yield before, 0, 0, True

    def scan(self, text: bytes) -> tuple[int, list[tuple[str, int]], dict[str, float]]:
        """The number of words, every name with its first word's number, and the share
        of each wording that the best chain of runs covers."""
        named, cover = [], defaultdict(int)
        chains: dict[int, tuple[int, int, int]] = {}
        for end, length, state, last in self.runs(text):
            if not last:
                named += [
                    (name, end - size) for size, name in self.named[state] if size <= length
                ]
            elif length >= LEAST_RUN:
                at = defaultdict(list)
                for wording, place in self.automaton.places[state]:
                    if wording < len(self.sizes):
                        at[wording].append(place)
                for wording, places in at.items():
                    text_end, done, covered = chains.get(wording, (-GAP - 1, 0, 0))
                    if end - length - text_end > GAP or max(places) <= done:
                        done = covered = 0
                    place = min(p for p in places if p > done)
                    covered += min(length, place - done)
                    chains[wording] = end, place, covered
                    cover[wording] = max(cover[wording], covered)
        return end, named, {self.labels[w]: c / self.sizes[w] for w, c in cover.items()}


def scan_licenses(
    docs: DataFrame, names: dict[str, str] = NAMES, finer_names: dict[str, str] = FINER_NAMES,
    texts: dict[str, str] = TEXTS,
) -> DataFrame:
    """The licences that every document names or quotes.

    Returns `doc_id, n_words, n_base, first_word, last_word, base_labels, labels,
    score`.  `n_base` counts all places of `names`, `first_word` and `last_word` are
    the numbers of the words where the first and the last of them start (from 0), and
    `base_labels` joins their labels.  `labels` adds those of `finer_names` and of the
    wordings in `texts` that are covered to at least 60%.  `score` is the largest
    share of a wording that the text covers, at least 0.5 if it names a licence.

    Null and empty texts have no words, no labels and score 0.  Repeated rows all
    stay.  An empty table gives no rows.
    """
    schema = (
        "doc_id long, n_words long, n_base long, first_word long, last_word long, "
        "base_labels string, labels string, score double"
    )

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner({**finer_names, **names}, texts)
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                part = batch.slice(at, SLICE)
                rows = []
                for text in part["text"]:
                    n_words, named, cover = scanner.scan(text.as_py() or b"")
                    places = [start for name, start in named if name in names]
                    base = {names[name] for name, _ in named if name in names}
                    labels = base | {finer_names[name] for name, _ in named if name not in names}
                    labels |= {label for label, share in cover.items() if share >= LEAST_COVER}
                    rows.append((
                        n_words, len(places), min(places, default=None),
                        max(places, default=None), ",".join(sorted(base)),
                        ",".join(sorted(labels)),
                        max([*cover.values(), NAMED_SCORE if named else 0.0]),
                    ))
                types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
                fields = [field.split(" ")[0] for field in schema.split(", ")]
                yield pa.RecordBatch.from_arrays([part["doc_id"], *columns], fields)

    return docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary").alias("text")
    ).mapInArrow(scan, schema)
