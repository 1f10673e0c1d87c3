"""Toxicity scores from a lexicon that also matches misspelled terms.

The lexicon holds the words and word stems that labelled toxic texts have and clean
ones lack. Its terms form a trie; Levenshtein automata of all terms at once walk it
along each word of a text, so a word costs a few steps whatever the size of the
lexicon. The words around a match tell abuse, which is aimed at someone, from
quotation, which repeats it. A ridge regression weighs the matches of a text.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replenish.llm.scoring import fit_scorer, held_out, score_rows, with_folds
from replenish.llm.tables import read_table, stored

#: The lexicon is learned from so many labelled documents of each kind at most.
LEXICON_DOCUMENTS = 8_000
LEXICON_TERMS = 4_000
#: A term is in so many different toxic texts at least, a stem in twice as many.
LEAST_TEXTS = 5
STEM_LENGTHS = range(4, 8)
#: Documents with this score or a higher one are toxic.
THRESHOLD = 0.5
#: Words that a Python worker remembers; when full, it starts anew.
REMEMBERED = 1_000_000
WINDOW = 6
STEM = 3

_WORD = re.compile(r"[^\W_]+")
_OPENING, _CLOSING = "\"“„«‘", "\"”“»’"
#: Words that address a reader, in English, German, French and Spanish.
_ADDRESS = frozenset("you your yourself du dich dein ihr euch tu toi ton vous votre tú usted ustedes eres".split())


def _edits(term: str) -> int:
    """Edits allowed in a misspelling: short terms are too close to other words."""
    return 0 if len(term) < 5 else 1 if len(term) < 9 else 2


class Lexicon:
    """Finds terms within their allowed edits, and exact stems with any ending.

    A state is the set of (trie node, edits so far) that the read letters lead to;
    states and their transitions are made when first met.
    """

    def __init__(self, terms: tuple[str, ...], stems: tuple[str, ...], clean: tuple[str, ...] = ()):
        self.children: list[dict[str, int]] = [{}]
        self.allowed = [-1]
        self.stem = [False]
        self.clean = frozenset(clean)
        for term in terms:
            self.allowed[self._add(term)] = _edits(term)
        for term in stems:
            self.stem[self._add(term)] = True
        self.states: dict[frozenset, int] = {}
        self.members: list[frozenset] = []
        self.found: list[int | None] = []
        self.steps: list[dict[str, int]] = []
        self.dead = self._state(frozenset())
        self.start = self._state(self._closed({(0, 0)}))

    def _add(self, term: str) -> int:
        node = 0
        for letter in term:
            if letter not in self.children[node]:
                self.children[node][letter] = len(self.children)
                self.children.append({})
                self.allowed.append(-1)
                self.stem.append(False)
            node = self.children[node][letter]
        return node

    def _closed(self, members: set[tuple[int, int]]) -> frozenset:
        """With the nodes that leaving out letters of a term leads to."""
        todo, best = list(members), {}
        while todo:
            node, edits = todo.pop()
            if best.get(node, 3) > edits:
                best[node] = edits
                if edits < 2:
                    todo += [(child, edits + 1) for child in self.children[node].values()]
        return frozenset(best.items())

    def _state(self, members: frozenset) -> int:
        if members not in self.states:
            self.states[members] = len(self.members)
            self.members.append(members)
            self.steps.append({})
            ends = [edits for node, edits in members if edits <= self.allowed[node]]
            self.found.append(min(ends, default=None))
        return self.states[members]

    def _step(self, state: int, letter: str) -> int:
        after = set()
        for node, edits in self.members[state]:
            if letter in self.children[node]:
                after.add((self.children[node][letter], edits))
            if edits < 2:
                after.add((node, edits + 1))
                after.update((child, edits + 1) for child in self.children[node].values())
        self.steps[state][letter] = self._state(self._closed(after))
        return self.steps[state][letter]

    def match(self, word: str) -> int | None:
        """Edits between ``word`` and the nearest term, STEM if it only begins like
        one; None if there is no match."""
        node, stem = 0, False
        for letter in word:
            node = self.children[node].get(letter, -1)
            if node < 0:
                break
            stem = stem or self.stem[node]
        else:
            if self.allowed[node] >= 0:
                return 0
        if stem:
            return STEM
        state = self.start
        for letter in word:
            after = self.steps[state].get(letter)
            state = self._step(state, letter) if after is None else after
            if state == self.dead:
                return None
        found = self.found[state]
        return None if found and word in self.clean else found


def _counted_terms(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(word, toxic, clean): in how many different texts of a bounded sample.

    Beginnings of longer words count too, written with a star. Every text has the empty
    word, which so counts the texts.
    """
    marked = with_folds(labels, "toxic").select("doc_id", (F.col("label") >= 0.5).alias("toxic"))
    toxic, clean = (
        marked.filter(kind).orderBy(F.xxhash64("doc_id")).limit(LEXICON_DOCUMENTS)
        for kind in (F.col("toxic"), ~F.col("toxic"))
    )
    sample = toxic.union(clean)
    # at most LEXICON_DOCUMENTS rows of each kind
    texts = docs.join(F.broadcast(sample), "doc_id").select("text", "toxic")
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"))
    # near copies share their first words and count once
    texts = texts.select("toxic", words.alias("words")).withColumn("start", F.xxhash64(F.slice("words", 1, 12)))
    beginnings = (
        F.expr(f"transform(filter(words, w -> length(w) > {n}), w -> concat(left(w, {n}), '*'))") for n in STEM_LENGTHS
    )
    terms = F.concat("words", F.array(F.lit("")), *beginnings)
    return (
        texts.select("start", "toxic", F.explode(terms).alias("word"))
        .distinct()
        .groupBy("word")
        .agg(F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("clean"))
    )


def _beyond_chance(words: DataFrame, tested: int) -> list[str]:
    """The most surprising words, of which chance explains a tenth at most (Benjamini
    and Hochberg's procedure over all ``tested`` words)."""
    found = words.orderBy(F.desc("surprise"), "word").limit(LEXICON_TERMS).select("word", "surprise").collect()
    passing = [i for i, row in enumerate(found, 1) if tested * math.exp(-row["surprise"]) <= 0.1 * i]
    return [row["word"] for row in found[: max(passing, default=0)]]


def learn_lexicon(docs: DataFrame, labels: DataFrame) -> Lexicon:
    """Terms and stems of toxic texts, from labels that are not held out."""
    counted = stored(_counted_terms(docs, labels), "counted-terms")
    in_texts = F.col("toxic") + F.col("clean")
    every, is_stem = F.col("word") == "", F.col("word").endswith("*")
    toxic, clean, tested, tested_stems = counted.agg(
        F.max(F.when(every, F.col("toxic"))),
        F.max(F.when(every, F.col("clean"))),
        F.count_if(~is_stem & (in_texts >= LEAST_TEXTS)),
        F.count_if(is_stem & (in_texts >= 2 * LEAST_TEXTS)),
    ).first()
    if not toxic or not clean:
        return Lexicon((), ())
    # Chernoff's bound on the chance that a word which toxic and clean texts use alike is
    # in so many toxic ones, as a negative logarithm
    surprise = F.col("toxic") * F.log(F.col("toxic") / in_texts * ((toxic + clean) / toxic)) + F.when(
        F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / in_texts * ((toxic + clean) / clean))
    ).otherwise(0.0)
    # ten times as frequent in toxic texts
    frequent = F.col("toxic") * clean >= F.col("clean") * (10 * toxic)
    telling = counted.filter(~every & frequent & (F.col("toxic") >= LEAST_TEXTS)).withColumn("surprise", surprise)
    words = counted.filter(~is_stem & ~every)
    terms = _beyond_chance(telling.filter(~is_stem), tested)
    forms = (
        words.withColumn("length", F.explode(F.array(*map(F.lit, STEM_LENGTHS))))
        .filter(F.length("word") > F.col("length"))
        .groupBy(F.expr("concat(left(word, length), '*')").alias("word"))
        .agg(F.count("*").alias("forms"))
        .filter("forms >= 5")
    )
    prefixes = telling.filter(is_stem & (F.col("toxic") >= 2 * LEAST_TEXTS)).join(forms, "word")
    stems: list[str] = []
    for stem in sorted((word[:-1] for word in _beyond_chance(prefixes, tested_stems)), key=len):
        if not stem.startswith(tuple(stems)):
            stems.append(stem)
    lexicon = Lexicon(tuple(terms), tuple(stems))
    return Lexicon(tuple(terms), tuple(stems), _clean_neighbours(words, lexicon))


def _clean_neighbours(words: DataFrame, lexicon: Lexicon) -> tuple[str, ...]:
    """Words of clean texts that only look like a misspelled term."""

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [lexicon.match(word) in (1, 2) for word in batch["word"].to_pylist()]
            yield batch.filter(pa.array(kept, pa.bool_()))

    found = words.filter("clean > 0").select("word").mapInArrow(near, "word string")
    return tuple(row["word"] for row in found.limit(100 * LEXICON_TERMS).collect())


class Reader:
    """Matches whole texts, remembering the words it has met."""

    def __init__(self, lexicon: Lexicon):
        self.lexicon = lexicon
        self.met: set[str] = set()
        self.matched: dict[str, int] = {}

    def inputs(self, text: str) -> list[float]:
        """What the regression weighs; all zeros for a text without matches."""
        words = _WORD.findall(text.lower())
        different = set(words)
        for word in different - self.met:
            edits = self.lexicon.match(word)
            if edits is not None:
                self.matched[word] = edits
        self.met |= different
        hits = {word: self.matched[word] for word in different & self.matched.keys()}
        if len(self.met) > REMEMBERED:
            self.met.clear()
            self.matched.clear()
        if not hits:
            return [0.0] * 8
        where = [i for i, word in enumerate(words) if word in hits]
        exact, misspelled, stems = (
            sum(hits[words[i]] in edits for i in where) for edits in ((0,), (1, 2), (STEM,))
        )
        quoted = min(_quoted(text, hits), len(where))
        aimed = sum(
            not _ADDRESS.isdisjoint(words[max(0, i - WINDOW) : i + WINDOW + 1]) for i in where
        )
        abuse = exact + stems - quoted
        return [
            float(exact >= 1),
            float(exact >= 2),
            float(abuse >= 2),
            float(stems >= 2),
            float(np.log1p(misspelled)),
            float(np.log1p(abuse) if abuse > 0 else 0),
            quoted / len(where),
            aimed / len(where),
        ]


def _quoted(text: str, hits: dict[str, int]) -> int:
    """Matches between an opening and a closing quotation mark of one line."""
    if not any(mark in text for mark in _OPENING):
        return 0
    found = 0
    for line in text.lower().splitlines():
        for part in re.findall(f"[{_OPENING}]([^{_OPENING}{_CLOSING}]*)[{_CLOSING}]", line):
            found += sum(word in hits for word in _WORD.findall(part))
    return found


@lru_cache(maxsize=1)
def _reader(terms: tuple[tuple[str, ...], ...]) -> Reader:
    return Reader(Lexicon(*terms))


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, text_hash, score, toxic) of every row of ``docs`` (doc_id, text).

    The score is the chance that ``labels`` (doc_id, toxic) would mark the text 1.
    Null and empty texts have no matches and get the score of such texts, equal texts
    equal scores. Repeated rows and null ids are kept; other columns are ignored. An
    empty table gives an empty result, and without usable labels every score is 0.5.
    Texts whose score reaches the threshold are toxic, unless the labels tell no text
    from another, so that all would be.
    """
    lexicon = learn_lexicon(docs, labels)
    ends = [[], []]
    todo = [(0, "")]
    while todo:
        node, spelled = todo.pop()
        if lexicon.allowed[node] >= 0:
            ends[0].append(spelled)
        if lexicon.stem[node]:
            ends[1].append(spelled)
        todo += [(child, spelled + letter) for letter, child in lexicon.children[node].items()]
    terms = (tuple(ends[0]), tuple(ends[1]), tuple(lexicon.clean))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = _reader(terms)
        for batch in batches:
            inputs = [reader.inputs(text.as_py() or "") for text in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_hash"], pa.array(inputs, pa.list_(pa.float64()))],
                names=["doc_id", "text_hash", "inputs"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    matches = stored(
        texts.mapInArrow(run, f"doc_id {id_type}, text_hash long, inputs array<double>"),
        "lexicon-matches",
    )
    rows = matches.join(with_folds(labels, "toxic"), "doc_id")
    scorer = fit_scorer(rows, _with_constant, ridge=0.1)
    telling = bool(scorer.chance.min() < THRESHOLD)
    scores = score_rows(matches, scorer, ["doc_id", "text_hash"])
    return scores.withColumn("toxic", F.lit(telling) & (F.col("score") >= THRESHOLD))


def _with_constant(inputs: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(inputs)), inputs])


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from the labels that are not held out."""
    docs = read_table(spark, tables_dir, "documents")
    scores = score_toxicity(docs, read_table(spark, tables_dir, "labels"))
    return scores.select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
