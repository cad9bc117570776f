"""Language-model scores from a probabilistic suffix tree.

A text is a row of words and one end. Words are spelled out: the letters before
a letter, back to the word's start, are its context. The tree keeps a context
if it is common enough and predicts the next letter clearly otherwise than its
shorter suffix. Every distribution leans on that of the suffix below it, and a
letter is scored in the longest kept context. The tree learns from each distinct
word once, since it has to spell words never seen. Words seen in training have
their share of all text too; the spelling counts as much as words seen only once
make up of that text. Before that, the tree looks at the words ahead: after a
kept context of one or two words, the next word's chance comes from what followed
them in training (see word_contexts). Beside it stands the plain score of
the words' own frequencies. Both use exact counts over all training text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.common import distinct, mix, slices, split_words, stored
from contrail.llm.word_contexts import WordContexts, common_runs, kept_word_contexts
from contrail.session import ship_code

#: Least share of all letters a context must precede: at most 1/LEAST_SHARE contexts of each length.
LEAST_SHARE = 5e-5
#: Context lengths gathered together; longer ones only above contexts kept before.
LENGTHS = ((0, 3), (4, 5), (6, 8))
#: Evidence, in nats, by which a context must differ from its suffix.
LEAST_DIVERGENCE = 20.0
#: Weight of the suffix's distribution, in letters.
LEAN = 4.0
#: Words of at least this share of the text have their counts sent to every task: at most 1/COMMON_WORD of them.
COMMON_WORD = 3e-6
#: Words whose transitions a task counts together.
_HELD = 100_000
#: Letters with a column of their own in the scoring tables, the most frequent first.
_COLUMNS = 160


def _vocabulary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            words = split_words(part.column("text"))
            if not len(words.hash):
                continue
            first, codes = distinct(words.hash)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(words.hash[first].view(np.int64)),
                    pa.array([words.text(i) for i in first.tolist()], pa.string()),
                    pa.array(np.bincount(codes)),
                ],
                ["hash", "word", "n"],
            )


def spelled(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all words, each between two blanks, and how far into its word each one is."""
    text = np.frombuffer("".join(f" {w} " for w in words).encode("utf-32-le"), np.uint32)
    lengths = np.array([len(w) + 2 for w in words])
    return text, np.arange(len(text)) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def _transitions(low: int, high: int, parents: list[str] | None):
    """Count the letters after each context of low to high letters that continues a parent, the context without its first letters."""
    factor = np.uint64(0x8CB92BA72F3D8DD7)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = None
        if parents is not None:
            wanted = np.zeros(len(parents), np.uint64)
            for k in range(low - 1):
                wanted = wanted * factor + mix(np.array([ord(p[k]) for p in parents], np.uint64))
        for words in _grouped(batches):
            text, place = spelled(words)
            code = mix(text.astype(np.uint64))
            at = np.flatnonzero(place >= max(low, 1))
            if wanted is not None:
                # Hashes of the low - 1 letters before each place.
                before = np.zeros(len(at), np.uint64)
                for k in range(low - 1, 0, -1):
                    before = before * factor + code[at - k]
                at = at[np.isin(before, wanted)]
            for size in range(low, high + 1):
                at = at[place[at] >= size]
                key = np.zeros(len(at), np.uint64)
                for k in range(size, -1, -1):
                    key = key * factor + code[at - k]
                first, codes = distinct(key)
                strings = [text[i - size : i + 1].tobytes().decode("utf-32-le") for i in at[first].tolist()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([s[:-1] for s in strings], pa.string()), pa.array([s[-1] for s in strings], pa.string()), pa.array(np.bincount(codes, minlength=len(first)))],
                    ["context", "symbol", "n"],
                )

    return run


def _grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[list[str]]:
    held: list[str] = []
    for batch in batches:
        held += batch.column("word").to_pylist()
        if len(held) >= _HELD:
            yield held
            held = []
    if held:
        yield held


@dataclass
class SuffixTree:
    """Letter counts after each kept context; the empty one is the root."""

    counts: dict[str, dict[str, int]]

    def __post_init__(self):
        self.total = {s: sum(c.values()) for s, c in self.counts.items()}
        # Every beginning of a kept context is a state, so that no context is missed on the way to it.
        self.states = {s[:k] for s in self.counts for k in range(len(s) + 1)}
        self.steps: dict[str, dict[str, tuple[float, str]]] = {}
        self._tabulate()

    def _tabulate(self) -> None:
        """Tables of log10 chance and next state for every state and frequent letter."""
        root = self.counts[""]
        letters = sorted(root, key=lambda c: (-root[c], c))[:_COLUMNS]
        self.column = np.full(0x110000, -1, np.int16)
        self.column[[ord(c) for c in letters]] = np.arange(len(letters))
        names = sorted(self.states, key=len)
        number = {s: i for i, s in enumerate(names)}
        chances = np.zeros((len(names), len(letters)))
        self.after = np.zeros((len(names), len(letters)), np.int32)
        for i, state in enumerate(names):
            below = number.get(state[1:], 0)
            if state:
                k = 1
                while state[k:] not in number:
                    k += 1
                below = number[state[k:]]
                chances[i], self.after[i] = chances[below], self.after[below]
            if state in self.counts:
                own = np.zeros(len(letters))
                for c, n in self.counts[state].items():
                    if (j := self.column[ord(c)]) >= 0:
                        own[j] = n
                chances[i] = (own + LEAN * chances[i]) / (self.total[state] + LEAN) if state else own / (self.total[state] + 1)
            for j, c in enumerate(letters):
                if (to := number.get(state + c)) is not None:
                    self.after[i, j] = to
        with np.errstate(divide="ignore"):
            self.log_chance = np.log10(chances, out=chances)
        self.start = number.get(" ", 0)

    def score_all(self, words: list[str]) -> np.ndarray:
        """log10 probability of each word's letters and end, letter by letter for all words at once."""
        if not self.log_chance.shape[1]:
            return np.array([self.score(w) for w in words])
        text, place = spelled(words)
        begin = np.flatnonzero(place == 0)
        length = np.diff(begin, append=len(text))
        column = self.column[text]
        total, state = np.zeros(len(words)), np.full(len(words), self.start)
        odd = np.unique(np.searchsorted(begin, np.flatnonzero(column < 0), "right") - 1)
        rows = np.argsort(-length, kind="stable")
        for k in range(1, int(length.max(initial=1))):
            rows = rows[: np.searchsorted(-length[rows], -k, "left")]
            c = column[begin[rows] + k]
            total[rows] += self.log_chance[state[rows], c]
            state[rows] = self.after[state[rows], c]
        # Words with rarer letters are spelled one at a time.
        for i in odd.tolist():
            total[i] = self.score(words[i])
        return total

    def chance(self, context: str, symbol: str) -> float:
        """Probability of a letter in the longest kept suffix of a context."""
        while context not in self.counts:
            context = context[1:]
        seen, total = self.counts[context].get(symbol, 0), self.total[context]
        if context:
            return (seen + LEAN * self.chance(context[1:], symbol)) / (total + LEAN)
        # Letters never seen share one count over all code points.
        return (seen or 1 / 0x110000) / (total + 1)

    def score(self, word: str) -> float:
        """log10 probability of a word's letters and its end."""
        state, total, steps = " ", 0.0, self.steps
        if state not in self.states:
            state = ""
        for symbol in f"{word} ":
            known = steps.setdefault(state, {})
            step = known.get(symbol)
            if step is None:
                after = state + symbol
                while after not in self.states:
                    after = after[1:]
                step = known[symbol] = math.log10(self.chance(state, symbol)), after
            total += step[0]
            state = step[1]
        return total


def kept_contexts(counts: dict[str, dict[str, int]]) -> dict[str, dict[str, int]]:
    """The root and those contexts whose next letters diverge from the nearest kept suffix's."""
    kept = {"": counts.get("", {})}
    for context in sorted(counts, key=len):
        if not context:
            continue
        suffix = context[1:]
        while suffix not in kept:
            suffix = suffix[1:]
        own, below = counts[context], kept[suffix]
        n, m = sum(own.values()), sum(below.values())
        if sum(c * math.log(c / n * m / max(below.get(x, 0), 0.5)) for x, c in own.items()) >= LEAST_DIVERGENCE:
            kept[context] = own
    return kept


@dataclass
class LanguageModel:
    words: DataFrame  # hash, n of every training word
    common: tuple[np.ndarray, np.ndarray]  # hashes in order, and counts, of common words
    contexts: dict[str, dict[str, int]]
    word_contexts: WordContexts
    texts: int
    tokens: int
    kinds: int
    singles: int  # words seen once

    def log_share(self, n):
        """Plain log10 frequency of a token seen n times in training."""
        return np.log10((n + 0.1) / (self.tokens + 0.1 * (self.kinds + 1)))

    @property
    def news(self) -> float:
        """Weight of a word's spelling against its count: the share of words seen once, by Good and Turing."""
        return (self.singles + 1) / (self.tokens + 2)


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Learn from every text of docs (column text; a null is an empty text)."""
    ship_code()
    docs = docs.select(F.col("text").cast("string").alias("text"))
    words = stored(
        docs.mapInArrow(_vocabulary, "hash long, word string, n long").groupBy("hash").agg(F.first("word").alias("word"), F.sum("n").alias("n")),
        "vocabulary",
    )
    texts = docs.count()
    kinds, running, singles = words.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") == 1)).first()
    common = words.filter(F.col("n") >= max(1.0, COMMON_WORD * running)).select("hash", "n").toArrow().to_pandas().sort_values("hash")

    counts: dict[str, dict[str, int]] = {}
    least, parents = 1.0, None
    for low, high in LENGTHS:
        following = (
            words.mapInArrow(_transitions(low, high, parents), "context string, symbol string, n long")
            .groupBy("context", "symbol").agg(F.sum("n").alias("n"))
            .groupBy("context").agg(F.sum("n").alias("total"), F.map_from_entries(F.collect_list(F.struct("symbol", "n"))).alias("next"))
        )
        if low == 0:
            following = stored(following, "contexts")
            root = following.filter("context = ''").first()
            least = max(2.0, LEAST_SHARE * (root.total if root else 0))
        found = {r.context: r.next for r in following.filter((F.col("total") >= least) | (F.col("context") == "")).collect()}
        counts.update(found)
        parents = [c for c in found if len(c) == high]
    following_words = kept_word_contexts(common_runs(docs, running, COMMON_WORD), pd.Series(common["n"].to_numpy(), common["hash"]), running, LEAST_DIVERGENCE)
    return LanguageModel(
        words.select("hash", "n"), (common["hash"].to_numpy(), common["n"].to_numpy()), kept_contexts(counts), following_words, texts, running + texts, kinds + (texts > 0), singles,
    )


def _scores(model: LanguageModel):
    hashes, counts = model.common
    contexts, word_contexts, texts, tokens = model.contexts, model.word_contexts, model.texts, model.tokens
    common_share, end_share = model.log_share(counts), float(model.log_share(texts))
    news = model.news
    common_part = (1 - news) * counts / max(1, tokens)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = SuffixTree(contexts)
        ends = (texts + 0.5) / (tokens + 1)
        more = math.log10(1 - ends)
        for batch in batches:
            for part in slices(batch):
                words = split_words(part.column("text"))
                n = np.diff(words.bounds)
                score, base, known = np.full(len(n), math.log10(ends)), np.full(len(n), end_share), np.full(len(n), int(texts > 0))
                rare, spelling = [()] * len(n), [()] * len(n)
                if len(words.hash):
                    first, codes = distinct(words.hash)
                    by_letter = tree.score_all([words.text(i) for i in first.tolist()]) + more
                    key = words.hash[first].view(np.int64)
                    at = np.minimum(np.searchsorted(hashes, key), max(0, len(hashes) - 1))
                    is_common = hashes[at] == key if len(hashes) else np.zeros(len(key), bool)
                    share = np.where(is_common, common_share[at], 0.0) if len(hashes) else np.zeros(len(key))
                    part_of = np.where(is_common, common_part[at], 0.0) if len(hashes) else np.zeros(len(key))
                    # Of the other words, only what their contexts leave them.
                    chance, end = word_contexts.apply(words, np.where(is_common, part_of + news * 10**by_letter, 1.0)[codes])
                    score += np.log10(end)
                    for out, values in ((score, np.log10(chance)), (base, share[codes]), (known, is_common[codes])):
                        sums = np.append(0, np.cumsum(values))
                        out += (sums[words.bounds[1:]] - sums[words.bounds[:-1]]).astype(out.dtype)
                    # The others' counts come from a join.
                    others = np.flatnonzero(~is_common[codes])
                    cuts = np.searchsorted(others, words.bounds)
                    other = words.hash[others].view(np.int64)
                    rare = [other[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
                    other = by_letter[codes[others]].astype(np.float32)
                    spelling = [other[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(n + 1, pa.int64()), pa.array(known, pa.int64()), pa.array(base), pa.array(score), pa.array(rare, pa.list_(pa.int64())), pa.array(spelling, pa.list_(pa.float32()))],
                    ["doc_id", "n_tokens", "n_known", "base_score", "score", "rare", "spelling"],
                )

    return run


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score every whole text of docs (doc_id, text; other columns are ignored, a null text is empty).

    Returns doc_id, n_tokens (words and one end), n_known (tokens seen in
    training), train_tokens, base_score (log10 by plain token frequencies) and
    score (the suffix tree's log10 probability of the text).
    """
    ship_code()
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = stored(docs.mapInArrow(_scores(model), "doc_id long, n_tokens long, n_known long, base_score double, score double, rare array<long>, spelling array<float>"), "scored")
    n = F.coalesce("n", F.lit(0))
    share = F.log10((n + 0.1) / (model.tokens + 0.1 * (model.kinds + 1)))
    news = model.news
    mixed = F.log10((1 - news) * n / max(1, model.tokens) + news * F.pow(F.lit(10.0), "spelled"))
    rare = (
        rows.select("doc_id", F.explode(F.arrays_zip("rare", "spelling")).alias("word"))
        .select("doc_id", F.col("word.rare").alias("hash"), F.col("word.spelling").cast("double").alias("spelled"))
        .join(model.words, "hash", "left")
        .groupBy("doc_id").agg(F.sum(share).alias("more"), F.sum(mixed).alias("mixed"), F.count("n").alias("known"))
    )
    return rows.join(rare, "doc_id", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"), F.lit(model.tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("more", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("mixed", F.lit(0.0))).alias("score"),
    )
