"""Finds and cuts passages of test items in training texts.

The words of the test items go into a generalised suffix automaton, which
holds every run of words of any item in space linear in their number. Each
document then streams through it once: the automaton gives, at each word, the
longest run ending there that also stands in an item. Runs as long as a window
(or as a whole item that is shorter than one) are hits.
"""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField

from stationlake.llm.batches import with_computed
from stationlake.session import scratch_path
from stationlake.sinks.scratch import materialize

WINDOW = 10
# Share of a document's words in hits from which on the whole document goes.
MAX_COVERAGE = 0.5
# Words of test items in one automaton, on average; more are searched for in blocks.
AUTOMATON_WORDS = 200_000

# Upper-case letters become lower-case; ASCII characters that are no letter or digit, blanks.
_FOLD = bytes(
    byte + 32 if 65 <= byte <= 90 else byte if byte >= 128 or 48 <= byte <= 57 or 97 <= byte <= 122 else 32
    for byte in range(256)
)
_WORD = re.compile("[0-9A-Za-z\u0080-\U0010ffff]+")
_WORD_IN_SQL = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8").translate(_FOLD).split()


class ItemAutomaton:
    """Every run of words of some items, with the items of each window-long run."""

    def __init__(self, items: tuple[tuple[str | None, str], ...], window: int):
        self.window, self.ids, self.shortest = window, {}, window
        self.steps, self.link, self.length = [{}], [-1], [0]
        self.owners: dict[int, set] = {}
        self.whole: dict[int, list[tuple[int, object]]] = {}
        sequences = []
        for name, text in items:
            if words := words_of(text):
                sequences.append((name, [self.ids.setdefault(word, len(self.ids)) for word in words]))
                self._add(sequences[-1][1])
        for name, sequence in sequences:
            if len(sequence) < window:
                self.shortest = min(self.shortest, len(sequence))
                state = 0
                for word in sequence:
                    state = self.steps[state][word]
                self.whole.setdefault(state, []).append((len(sequence), name))
            for _, state, run in self._matches(sequence):
                if run >= window:
                    self.owners.setdefault(self._cut(state), set()).add(name)

    def _state(self, steps: dict[int, int], link: int, length: int) -> int:
        self.steps.append(steps)
        self.link.append(link)
        self.length.append(length)
        return len(self.link) - 1

    def _split(self, state: int, word: int, target: int) -> int:
        """A copy of ``target`` for the runs that reach it from ``state`` and shorter ones."""
        copy = self._state(dict(self.steps[target]), self.link[target], self.length[state] + 1)
        self.link[target] = copy
        while state >= 0 and self.steps[state].get(word) == target:
            self.steps[state][word] = copy
            state = self.link[state]
        return copy

    def _add(self, sequence: list[int]) -> None:
        last = 0
        for word in sequence:
            target = self.steps[last].get(word)
            if target is not None:  # the run stands in an earlier item
                last = target if self.length[target] == self.length[last] + 1 else self._split(last, word, target)
                continue
            new, state = self._state({}, 0, self.length[last] + 1), last
            while state >= 0 and word not in self.steps[state]:
                self.steps[state][word] = new
                state = self.link[state]
            if state >= 0:
                target = self.steps[state][word]
                self.link[new] = (
                    target if self.length[target] == self.length[state] + 1 else self._split(state, word, target)
                )
            last = new

    def _matches(self, sequence):
        """Place, state and length of the longest known run that ends at each word."""
        steps, link, length = self.steps, self.link, self.length
        state = run = 0
        for place, word in enumerate(sequence):
            while state and word not in steps[state]:
                state = link[state]
                run = length[state]
            if (target := steps[state].get(word)) is None:
                run = 0
            else:
                state, run = target, run + 1
            yield place, state, run

    def _cut(self, state: int) -> int:
        """The state of the run's last ``window`` words."""
        while self.length[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def hits(self, words: list[bytes]) -> tuple[set[int], set]:
        """Places of the words inside occurrences, and the items that occur."""
        known = np.fromiter(map(self.ids.get, words, repeat(-1)), np.int64, len(words))
        gaps = np.concatenate(([-1], np.flatnonzero(known < 0), [len(words)]))
        places: set[int] = set()
        items: set = set()
        # Only stretches of words that some item has can hold an occurrence.
        for at in np.flatnonzero(np.diff(gaps) > self.shortest).tolist():
            first = int(gaps[at]) + 1
            for place, state, run in self._matches(known[first : int(gaps[at + 1])].tolist()):
                end = first + place + 1
                if run >= self.window:
                    places.update(range(end - self.window, end))
                    items |= self.owners[self._cut(state)]
                while self.whole and state > 0:
                    for size, name in self.whole.get(state, ()):
                        if size <= run:
                            places.update(range(end - size, end))
                            items.add(name)
                    state = self.link[state]
        return places, items


@lru_cache(maxsize=1)
def _automaton(items: tuple[tuple[str | None, str], ...], window: int) -> ItemAutomaton:
    return ItemAutomaton(items, window)


def _collected(items: DataFrame) -> tuple[tuple[str | None, str], ...]:
    """One block of items, which fits the driver and a task."""
    return tuple(sorted(set(map(tuple, items.collect())), key=lambda row: (row[0] or "", row[1])))


def _search(items: tuple[tuple[str | None, str], ...], window: int, texts: list[str | None]) -> list[tuple[set[int], set]]:
    """Hit places and items of each text."""
    automaton = _automaton(items, window)
    return [automaton.hits(words_of(text)) for text in texts]


def _hits_by_block(frame: DataFrame, items: DataFrame, text: str, window: int, blocks: int) -> DataFrame:
    """Digest, hit places and items of every text with hits, from one search for each block of items.

    A task holds the automaton of one block only, however many items there are.
    """
    spark = frame.sparkSession
    block = F.pmod(F.xxhash64("name", "item"), F.lit(blocks)).alias("block")
    parted, _ = materialize(items.select("name", "item", block).repartition("block"), "items", ["block"])
    texts = frame.select(F.sha2(F.col(text), 256).alias("digest"), F.col(text).alias("searched")).where("searched is not null")
    results = [StructField("places", ArrayType(LongType())), StructField("names", ArrayType(StringType()))]
    path = scratch_path(spark, "hits")
    for number in range(blocks):
        part = _collected(parted.where(F.col("block") == number).select("name", "item"))

        def compute(values, part=part):
            found = _search(part, window, values)
            return [[sorted(places) for places, _ in found], [list(names) for _, names in found]]

        hits = with_computed(texts, ["searched"], results, lambda compute=compute: compute)
        hits.where(F.size("places") > 0).drop("searched").write.parquet(f"{path}/block={number}")
    # Copies of a text have equal hits in each block, so a set holds at most one entry a block.
    kind = "digest string, places array<bigint>, names array<string>"
    return (
        spark.read.schema(kind)
        .parquet(path)
        .groupBy("digest")
        .agg(F.flatten(F.collect_set("places")).alias("_places"), F.flatten(F.collect_set(F.array_sort("names"))).alias("_names"))
    )


def _without(text: str, places: set[int]) -> str:
    """The text without the words at these places and what stands between neighbouring ones."""
    kept, start, previous = [], 0, None
    for place, word in enumerate(_WORD.finditer(text)):
        if place in places:
            if previous != place - 1:
                kept.append(text[start : word.start()])
            start, previous = word.end(), place
    return "".join([*kept, text[start:]])


def find_passages(
    frame: DataFrame,
    items: DataFrame,
    key: str = "item_id",
    text: str = "text",
    window: int = WINDOW,
    cut: bool = False,
) -> DataFrame:
    """Adds ``n_words``, ``n_hit`` and ``item_ids`` (sorted strings) to each document.

    Words are runs of ASCII letters and digits and of any other non-ASCII
    characters, ASCII letters in lower case. A word is hit when it lies inside
    an occurrence of ``window`` consecutive words of an item, or of a whole
    item of fewer words. With ``cut``, ``text`` comes back without the hit
    words. NULL and empty texts have no words; items without text or words are
    nowhere; an item without id hits but is not listed. Any number of items is
    searched for: those beyond AUTOMATON_WORDS in blocks, one after another.
    """
    items = items.select(F.col(key).cast("string").alias("name"), F.col(text).alias("item")).where("item is not null")
    words = items.agg(F.sum(F.regexp_count("item", F.lit(_WORD_IN_SQL)))).first()[0] or 0
    results = [
        StructField("n_words", LongType()),
        StructField("n_hit", LongType()),
        StructField("item_ids", ArrayType(StringType())),
        *[StructField(text, StringType())] * cut,
    ]

    def described(texts: list[str | None], found: list[tuple[set[int], set]]) -> list[list]:
        made = [
            [len(words_of(value)) for value in texts],
            [len(places) for places, _ in found],
            [sorted(name for name in names if name is not None) for _, names in found],
        ]
        return made + [[_without(t, places) if places else t for t, (places, _) in zip(texts, found)]] * cut

    if words <= AUTOMATON_WORDS:
        block = _collected(items)
        return with_computed(frame, [text], results, lambda: lambda texts: described(texts, _search(block, window, texts)))
    hits = _hits_by_block(frame, items, text, window, -(-words // AUTOMATON_WORDS))
    joined = frame.join(hits, F.sha2(frame[text], 256) == hits["digest"], "left").drop(hits["digest"])

    def merge(texts, places, names):
        return described(texts, [(set(at or ()), set(of or ())) for at, of in zip(places, names)])

    return with_computed(joined, [text, "_places", "_names"], results, lambda: merge).drop("_places", "_names")


def decontaminate(frame: DataFrame, items: DataFrame, max_coverage: float = MAX_COVERAGE, **options) -> DataFrame:
    """The documents without passages of the items.

    Hit words are cut from a text; a document goes altogether when more than
    ``max_coverage`` of its words are hit. Other documents stay as they are.
    """
    found = find_passages(frame, items, cut=True, **options)
    return found.where(F.col("n_hit") <= max_coverage * F.col("n_words"))
