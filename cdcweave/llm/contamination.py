"""Benchmark items that leaked into documents, with other numbers, names or units too.

Texts become templates: numbers, units and names turn into typed placeholders.
Windows of words and of template words are joined by their hash. Where templates match, the
values behind the placeholders must correspond one to one, so a question with
new numbers is found, and text that merely has the same shape is not.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcweave.llm.batches import column_chunks, read_table

WINDOW_WORDS = 8
MIN_SHARE = 0.5         # of an item's windows that a document must have
MIN_RUN = 50            # matching words in a row that are enough, however long the item is
MIN_PLAIN = 0.5         # of a window's words that are no placeholders
MIN_ITEM_WORDS = 3      # shorter items match only texts that hold nothing else
KEPT_WORDS = 400_000    # words whose codes a task remembers before it starts afresh

# Words, numbers, and the signs after which a capital letter is no sign of a name.
TOKENS = re.compile(r"[^\W\d_]+|\d+(?:[.,]\d+)*|[.!?:\n|]")
# The same tokens, found in half the time, for texts of ASCII only.
ASCII_TOKENS = re.compile(r"[A-Za-z]+|[0-9]+(?:[.,][0-9]+)*|[.!?:\n|]")
# Units that may follow a number.
UNITS = frozenset("mm cm m km in ft yd mi mg g kg t oz lb ml cl l gal s sec min h hr hrs ms kb mb gb tb w kw hz khz mhz "
                  "v a usd eur gbp dollars euros pounds cents percent degrees years months weeks days hours minutes "
                  "seconds metres meters kilometres kilometers miles feet inches litres liters grams kilograms".split())
WORD, CAPITAL, NUMBER, STOP = range(4)
NUMBER_SLOT, UNIT_SLOT, NAME_SLOT = (np.uint64(xxhash.xxh64_intdigest(kind)) for kind in ("number", "unit", "name"))
# Words that often begin a sentence and are no names, for benchmarks too small to have them in lower case.
OPENERS = frozenset("a an the this that these those what who whom whose which when where why how is are was were do does "
                    "did can could will would should has have had if in on at for from with of to and or but it he she "
                    "they we you there find solve calculate compute name list give explain describe".split())
STEP = np.uint64(0x9E3779B97F4A7C15)
EXACT, TEMPLATE, NAMED = range(3)       # how a window was read: NAMED takes possible names for names
PLACE_MASK = np.uint64((1 << 26) - 1)   # part of a hash that is its place among the wanted bits

WINDOWS = "id long, size int, windows array<struct<hash:long,place:int,level:byte,plain:boolean,slots:array<long>>>"


def _mixed(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One hash for two in this order."""
    both = (first ^ (second >> np.uint64(32)) ^ (second << np.uint64(32))) * STEP + second
    return both ^ (both >> np.uint64(29))


def window_hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every window, from hashes of 1, 2, 4 and more words side by side."""
    count, width, at = len(codes) - size + 1, 1, 0
    found = np.full(count, size, np.uint64)
    while True:
        if size & width:
            found = _mixed(found, codes[at:at + count])
            at += width
        if at == size:
            return found
        codes = _mixed(codes[:-width], codes[width:])
        width *= 2


class _Places(dict):
    """Numbers words in the order in which they come up, and tells ``learn`` about each new one."""

    def __init__(self, learn: Callable[[str, int], None]) -> None:
        self._learn = learn

    def __missing__(self, word: str) -> int:
        place = self[word] = len(self)
        self._learn(word, place)
        return place


class TemplateReader:
    """Turns texts into windows of template words; with ``wanted`` bits, only windows whose bit is set."""

    def __init__(self, sizes: list[int], common_words: frozenset[str], wanted: np.ndarray | None = None) -> None:
        self._sizes = sizes
        self._common_words = common_words
        self._wanted = wanted
        self._at = _Places(self._learn)
        self._codes = np.zeros(KEPT_WORDS, np.uint64)
        self._kinds = np.zeros(KEPT_WORDS, np.int8)
        self._units = np.zeros(KEPT_WORDS, bool)
        self._common = np.zeros(KEPT_WORDS, bool)

    def read(self, text: str) -> tuple[np.ndarray, ...]:
        """For each word its template code, its own code, whether it fills a slot, and two marks of possible names.

        A capital letter at a possible sentence start may be a name's or not,
        and so may that of a word known in lower case, as in a quotation. The
        first mark is for words not known in lower case, the second for others.
        """
        tokens = (ASCII_TOKENS if text.isascii() else TOKENS).findall(text)
        parts = [self._look_up(tokens[i:i + 50_000]) for i in range(0, len(tokens), 50_000)]
        if not parts:
            return np.empty(0, np.uint64), np.empty(0, np.uint64), *(np.empty(0, bool) for _ in range(3))
        codes, kinds, units, common = map(np.concatenate, zip(*parts))
        before = np.concatenate([[STOP], kinds[:-1]])
        number = kinds == NUMBER
        unit = units & (before == NUMBER)
        capital = (kinds == CAPITAL) & ~unit
        start, inner = capital & (before == STOP), capital & (before != STOP)
        name = inner & ~common
        # "What" or "The" at a start is no name, unless the text has it with a capital inside a sentence too.
        either = (inner | (start & np.isin(codes, codes[inner]))) & common
        template = np.select([number, unit, name], [NUMBER_SLOT, UNIT_SLOT, NAME_SLOT], codes)
        words = kinds != STOP
        return template[words], codes[words], (number | unit | name)[words], (start & ~common)[words], either[words]

    def _learn(self, token: str, place: int) -> None:
        low = token.lower()
        self._codes[place] = xxhash.xxh64_intdigest(low)
        self._kinds[place] = (NUMBER if token[0].isdigit() else STOP if not token[0].isalpha()
                              else CAPITAL if token[0].isupper() else WORD)
        self._units[place] = low in UNITS
        self._common[place] = low in self._common_words

    def _look_up(self, tokens: list[str]) -> tuple[np.ndarray, ...]:
        if len(self._at) + len(tokens) > KEPT_WORDS:
            self._at.clear()
        places = np.fromiter(map(self._at.__getitem__, tokens), np.int64, len(tokens))
        return self._codes[places], self._kinds[places], self._units[places], self._common[places]

    def windows(self, text: str) -> list[tuple[int, np.ndarray, ...]]:
        """By size: hashes, places, levels, whether mostly plain, and the slot values with their number in each window.

        Each window stands once with its exact words. One with placeholders,
        at most half of its words, also stands as a template, and again with
        each mark's words, and those of both, read as names.
        """
        template, codes, slots, rare, common = self.read(text)
        found = []
        for size in self._sizes:
            count = len(codes) - size + 1
            if count < 1 or (size < MIN_ITEM_WORDS and count > 1):
                continue
            most = size * (1 - MIN_PLAIN)
            filled, rares, commons = (_inside(marks, size) for marks in (slots, rare, common))
            plain = filled <= most
            rows = [self._read(codes, slots, size, np.arange(count), EXACT, codes),
                    self._read(template, slots, size, np.flatnonzero((filled > 0) & plain), TEMPLATE, codes)]
            for names, more, here in ((rare, rares, rares > 0), (common, commons, commons > 0),
                                      (rare | common, rares + commons, (rares > 0) & (commons > 0))):
                at = np.flatnonzero(here & (filled + more <= most))
                if len(at):
                    rows.append(self._read(np.where(names, NAME_SLOT, template), slots | names, size, at, NAMED, codes))
            hashes, places, levels, values, filled = map(np.concatenate, zip(*rows))
            if len(places):
                found.append((size, hashes, places, levels, plain[places], values, filled))
        return found

    def _read(self, template: np.ndarray, slots: np.ndarray, size: int, places: np.ndarray, level: int,
              codes: np.ndarray) -> tuple[np.ndarray, ...]:
        """Hashes, places, levels, slot values and their numbers of the windows at these places."""
        hashes = window_hashes(template, size)[places] if len(places) else np.empty(0, np.uint64)
        if self._wanted is not None:
            kept = (self._wanted[(hashes & PLACE_MASK) >> np.uint64(6)] >> (hashes & np.uint64(63))) & np.uint64(1) > 0
            hashes, places = hashes[kept], places[kept]
        levels = np.full(len(places), level, np.int8)
        if level == EXACT:
            return hashes, places, levels, np.empty(0, np.uint64), np.zeros(len(places), np.int64)
        before = np.concatenate([[0], np.cumsum(slots)])
        first, filled = before[places], before[places + size] - before[places]
        ends = np.cumsum(filled)
        inside = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - filled, filled)
        return hashes, places, levels, codes[slots][np.repeat(first, filled) + inside], filled


def _inside(marks: np.ndarray, size: int) -> np.ndarray:
    """How many words of each window are marked."""
    before = np.concatenate([[0], np.cumsum(marks)])
    return before[size:] - before[:-size]


def _windows_task(sizes: list[int], common_words: frozenset[str],
                  wanted: np.ndarray | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = TemplateReader(sizes, common_words, wanted)
        for ids, texts in column_chunks(batches):
            rows = [(i, *found) for i, text in zip(ids, texts) for found in reader.windows(text)]
            if not rows:
                continue
            row_ids, row_sizes, hashes, places, levels, plain, values, filled = zip(*rows)
            slots = pa.ListArray.from_arrays(_offsets(np.concatenate(filled)), pa.array(np.concatenate(values).view(np.int64)))
            windows = pa.StructArray.from_arrays(
                [pa.array(np.concatenate(hashes).view(np.int64)), pa.array(np.concatenate(places).astype(np.int32)),
                 pa.array(np.concatenate(levels)), pa.array(np.concatenate(plain)), slots],
                ["hash", "place", "level", "plain", "slots"])
            yield pa.record_batch({
                "id": pa.array(row_ids, pa.int64()), "size": pa.array(row_sizes, pa.int32()),
                "windows": pa.ListArray.from_arrays(_offsets([len(h) for h in hashes]), windows)})
    return run


def _offsets(lengths: np.ndarray | list[int]) -> pa.Array:
    return pa.array(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32))


def _exploded(texts: DataFrame, key: str, sizes: list[int], common_words: frozenset[str],
              wanted: np.ndarray | None = None) -> DataFrame:
    """One row per window and reading: ``<key>, size, hash, place, level, plain, slots``."""
    rows = texts.select(F.col(key).cast("long"), "text").where(F.col(key).isNotNull() & F.col("text").isNotNull())
    return (rows.mapInArrow(_windows_task(sizes, common_words, wanted), WINDOWS)
            .select(F.col("id").alias(key), "size", F.inline("windows")))


def _common_words(items: DataFrame) -> frozenset[str]:
    """Words that the items have both with a capital letter and without, and the usual openers."""
    word = F.explode(F.regexp_extract_all("text", F.lit(r"\p{L}+"), F.lit(0)))
    small = F.col("word") == F.lower("word")
    both = (items.select(word.alias("word")).groupBy(F.lower("word").alias("low"))
            .agg(F.bool_or(small).alias("small"), F.bool_or(~small).alias("capital")).where("small and capital"))
    return OPENERS.union(row.low for row in both.select("low").collect())


def _hash_bits(windows: DataFrame) -> np.ndarray:
    """A bit for each hash, in 8 MB however many there are; windows without one cannot match."""
    place = F.col("hash").bitwiseAND(F.lit(int(PLACE_MASK)))
    rows = (windows.groupBy(F.shiftright(place, 6).alias("at"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(hash & 63 as int))")).alias("bits")).toArrow())
    bits = np.zeros((int(PLACE_MASK) + 1) // 64, np.int64)
    bits[rows["at"].to_numpy()] = rows["bits"].to_numpy()
    return bits.view(np.uint64)


def _one_to_one(pairs: Column) -> Column:
    return ((F.size(pairs) == F.size(F.array_distinct(pairs["item_slots"])))
            & (F.size(pairs) == F.size(F.array_distinct(pairs["slots"]))))


def _longest_run(places: Column) -> Column:
    """How many windows of an item follow each other without a gap."""
    def step(state: Column, place: Column) -> Column:
        run = F.when(place == state["last"] + 1, state["run"] + 1).otherwise(F.lit(1))
        return F.struct(place.alias("last"), run.alias("run"), F.greatest(state["best"], run).alias("best"))

    return F.aggregate(F.array_sort(F.array_distinct(places)),
                       F.struct(F.lit(-2).alias("last"), F.lit(0).alias("run"), F.lit(0).alias("best")),
                       step, lambda state: state["best"])


def find_leaks(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS,
               min_share: float = MIN_SHARE, min_run: int = MIN_RUN) -> DataFrame:
    """``doc_id, item_id, share``: documents that hold at least that share of an item's windows.

    Documents with ``min_run`` matching words in a row are returned too,
    whatever share of the item that is.

    An item of fewer words than a window is one window; one of fewer than
    ``MIN_ITEM_WORDS`` says so little that it only matches texts with no other
    words. Windows with the same
    words always match. Others match where a stretch of the document and the
    item correspond word by word and their numbers, names and units do so one
    to one. A capital letter that may but need not be a name's is read both
    ways. Windows that are mostly placeholders match by their exact words
    only, and the share is also taken without them, whichever is higher. Null
    texts and ids match nothing.
    """
    items = benchmark.select("item_id", "text").distinct()
    words = F.size(F.regexp_extract_all("text", F.lit(r"\p{L}+|\p{N}+(?:[.,]\p{N}+)*"), F.lit(0)))
    short = items.select(words.alias("n")).where(F.col("n").between(1, window_words - 1)).distinct().collect()
    sizes = sorted({window_words, *(row.n for row in short)})
    item_size = F.least(words, F.lit(window_words))
    common_words = _common_words(items)
    wanted = (_exploded(items, "item_id", sizes, common_words)
              .join(items.select("item_id", item_size.alias("size")).distinct(), ["item_id", "size"])
              .withColumnsRenamed({"place": "item_place", "level": "item_level", "slots": "item_slots"}))
    totals = wanted.groupBy("item_id").agg(
        F.countDistinct("item_place").alias("windows"),
        F.countDistinct(F.when(F.col("plain"), F.col("item_place"))).alias("plain_windows"))
    hits = _exploded(docs, "doc_id", sizes, common_words, _hash_bits(wanted)).drop("plain").join(wanted, ["size", "hash"])
    level = F.greatest("level", "item_level")
    window = F.struct("item_place", "plain")
    pairs = F.arrays_zip("item_slots", "slots")

    def up_to(highest: int) -> list[Column]:
        return [F.collect_set(F.when(level <= highest, window)).alias(f"places_{highest}"),
                F.array_distinct(F.flatten(F.collect_set(F.when(level <= highest, pairs)))).alias(f"pairs_{highest}")]

    stretches = (hits.groupBy("doc_id", "item_id", (F.col("place") - F.col("item_place")).alias("shift"))
                 .agg(*up_to(NAMED), *up_to(TEMPLATE), *up_to(EXACT))
                 .withColumn("places", F.when(_one_to_one(F.col(f"pairs_{NAMED}")), F.col(f"places_{NAMED}"))
                             .when(_one_to_one(F.col(f"pairs_{TEMPLATE}")), F.col(f"places_{TEMPLATE}"))
                             .otherwise(F.col(f"places_{EXACT}"))))
    found = (stretches.groupBy("doc_id", "item_id")
             .agg(F.array_distinct(F.flatten(F.collect_list("places"))).alias("found"),
                  F.max(_longest_run(F.col("places.item_place"))).alias("run")))
    plain_share = F.size(F.filter("found", lambda w: w["plain"])) / F.greatest("plain_windows", F.lit(1))
    share = F.greatest(F.size("found") / F.col("windows"), plain_share)
    return (found.join(totals, "item_id").where((share >= min_share) | (F.col("run") + window_words - 1 >= min_run))
            .select("doc_id", "item_id", share.alias("share")))


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
