"""Document toxicity scoring based on clauses matched by a weighted finite-state grammar.

A *cue* is a weighted insulting or violent word, or a word prefix (written ``stem*``). Every clause containing
a cue is run through the transducer from ``build_abuse_transducer``. A match's weight is its cue weight times the
arc weight, so "you are an idiot" scores higher than "she said he was no idiot". A clause's weight is the sum of
its match weights, and the document score is a logistic function of the clause weights and the document length.
Line breaks are treated as spaces, so rewrapping does not affect the score; a blank line ends both the current
clause and any open quotation.

An everyday noun such as "trash" or "clown" counts as abuse when directed at a person. Otherwise its weight is
scaled by the strongest unambiguous match in the text.

The built-in cues need no labels. :func:`fit` discovers additional cues from labelled documents in any language,
and learns all cue weights from the grammar's matches. Scoring requires no shuffle.
"""

import re
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import lru_cache
from math import log1p, tanh

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, sqrt, xxhash64

from billrelay.llm.abuse_grammar import (
    EVERYDAY_NOUN,
    FINDINGS,
    INSULT,
    POSSIBLE_ABUSE,
    STOP,
    THREAT,
    TOKEN_CLASSES,
    VIOLENCE,
    WORD,
    build_abuse_transducer,
)
from billrelay.llm.batches import (
    BatchFunction,
    map_texts,
    iter_text_slices,
    sanitize_text,
)
from billrelay.llm.transducers import Transducer
from billrelay.runtime import broadcast_if_small, materialized

ASSESSMENT_TYPE = "struct<score: double, clauses: array<struct<start: int, end: int, kind: string, weight: double>>>"
_EVIDENCE_TYPE = "struct<length_term: double, cues: array<int>, amounts: array<double>>"

_WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]{1,2}\b)?")
_TOKEN = re.compile(rf"{_WORD.pattern}|[.!?;,:\"“”„«»]")
_CLAUSE = re.compile(r"[^.!?;]+[.!?;]?")
_QUOTE = re.compile('["“”„«»]')
_PARAGRAPH_END = re.compile(r"\n[^\S\n]*\n|\Z")
_STEM_LENGTHS = range(4, 9)
_BUILT_IN_WEIGHT, _BUILT_IN_BIAS = 2.5, -4.0
_USUAL_LENGTH, _GREAT_LENGTH = 1_000, 10_000

# Minimum number of toxic documents and minimum odds ratio for a candidate cue.
_FEWEST_TOXIC_DOCUMENTS = 2
_LEAST_ODDS_RATIO = 4.0
_PULL_TO_BUILT_IN, _COST_OF_NEW_CUE = 0.3, 1.1
_COORDINATE_DESCENT_PASSES = 40


def _built_in_weights() -> dict[str, float]:
    cue_classes = (INSULT, EVERYDAY_NOUN, VIOLENCE)
    return {
        word: _BUILT_IN_WEIGHT
        for word, symbol in TOKEN_CLASSES.items()
        if symbol in cue_classes
    }


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression coefficients: cue weights, bias and length weight. Defaults to the built-in model."""

    weights: Mapping[str, float] = field(default_factory=_built_in_weights)
    bias: float = _BUILT_IN_BIAS
    length_weight: float = 0.0


def assess(text: Column | str, model: ToxicityModel) -> Column:
    """Return a struct of the text's toxicity ``score`` (0 to 1) and the ``clauses`` matched by the grammar.

    Each clause has ``start`` and ``end`` offsets in code points, a ``weight`` and the ``kind`` of its
    highest-weighted match. Null or empty text has no clauses and is scored on the bias alone. This is a column
    expression: duplicate rows get identical results, empty input stays empty, and other columns are ignored.
    """
    grammar = build_abuse_transducer()
    return map_texts(
        text, lambda: _CueExtractor(grammar, model).assess, ASSESSMENT_TYPE
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.3,
    text_col: str = "text",
) -> DataFrame:
    """Keep rows that score below ``threshold`` or have no abusive clause, preserving all columns."""
    grammar = build_abuse_transducer()

    def make_batch_filter() -> BatchFunction:
        extractor = _CueExtractor(grammar, model)
        return lambda texts: [
            row["score"] < threshold or not row["clauses"]
            for row in extractor.assess(texts)
        ]

    return docs.filter(map_texts(text_col, make_batch_filter, "boolean"))


def fit(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_documents: int = 20_000,
) -> ToxicityModel:
    """Learn cues and weights from labelled documents, where 1 is toxic and 0 is non-toxic.

    At most ``max_documents`` documents are sampled by id hash. Every word and stem associated with the toxic class
    is a candidate cue. Only the sample's matches are collected to the driver, never its texts.

    Rows with a null id, text or label are dropped. The sample is deduplicated by id and by text, and a document is
    toxic if any of its duplicates is. Returns the built-in model if either class is missing from the sample.
    """
    sampled_labels = (
        labels.select(
            col(id_col).alias("id"), col(label_col).cast("int").alias("toxic")
        )
        .filter(col("id").isNotNull() & col("toxic").isin(0, 1))
        .groupBy("id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(xxhash64("id"), "id")
        .limit(max_documents)
    )
    labelled_texts = (
        docs.filter(col(text_col).isNotNull())
        .select(col(id_col).alias("id"), sanitize_text(text_col).alias("text"))
        .join(broadcast_if_small(sampled_labels, max_documents), "id")
        .groupBy("id", "toxic")
        .agg(F.min("text").alias("text"))
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
    )
    with materialized(labelled_texts) as sample:
        doc_count, toxic_count = sample.agg(count("*"), F.sum("toxic")).first()
        if not toxic_count or toxic_count == doc_count:
            return ToxicityModel()
        candidates = _select_candidate_cues(
            sample, toxic_count / (doc_count - toxic_count)
        )
        initial_model = ToxicityModel(
            dict.fromkeys(candidates, 0.0) | _built_in_weights()
        )
        grammar = build_abuse_transducer()
        evidence = map_texts(
            "text",
            lambda: _CueExtractor(grammar, initial_model).evidence,
            _EVIDENCE_TYPE,
        )
        features = sample.select(
            xxhash64("text").alias("key"), "toxic", evidence.alias("found")
        )
        return _fit_logistic_regression(
            features.select("key", "toxic", "found.*").toArrow().sort_by("key"),
            initial_model,
        )


def _get_word_cues(word: str) -> list[str]:
    """Return the cues a word can match: the word itself and its stems."""
    return [
        word,
        *(f"{word[:length]}*" for length in _STEM_LENGTHS if length < len(word)),
    ]


def _select_candidate_cues(sample: DataFrame, prior_odds: float) -> list[str]:
    """Return the words and stems overrepresented in the sample's toxic documents, strongest association first."""

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"]):
                get_cues, doc_freq, toxic_freq = (
                    lru_cache(maxsize=None)(_get_word_cues),
                    Counter(),
                    Counter(),
                )
                for row in batch[row_slice].to_pylist():
                    words = (
                        set(_WORD.findall(_normalize_text(row["text"])))
                        - TOKEN_CLASSES.keys()
                    )
                    cues = {cue for word in words for cue in get_cues(word)}
                    doc_freq.update(cues)
                    toxic_freq.update(cues if row["toxic"] else ())
                columns = [
                    list(doc_freq),
                    list(doc_freq.values()),
                    [toxic_freq[cue] for cue in doc_freq],
                ]
                yield pa.record_batch(
                    columns,
                    pa.schema(
                        {"cue": pa.string(), "all": pa.int64(), "toxic": pa.int64()}
                    ),
                )

    toxic_rate = prior_odds / (1 + prior_odds)
    toxic_count = col("toxic")
    clean_count = col("all") - col("toxic")
    candidates = (
        sample.mapInArrow(count_documents, "cue string, all long, toxic long")
        .groupBy("cue")
        .agg(F.sum("all").alias("all"), F.sum("toxic").alias("toxic"))
        .filter(
            (toxic_count >= _FEWEST_TOXIC_DOCUMENTS)
            & (toxic_count >= _LEAST_ODDS_RATIO * prior_odds * clean_count)
        )
        .orderBy(desc((toxic_count - toxic_rate * col("all")) / sqrt("all")), "cue")
    )
    return [row.cue for row in candidates.select("cue").collect()]


def _fit_logistic_regression(
    rows: pa.Table, initial_model: ToxicityModel
) -> ToxicityModel:
    """Fit by coordinate descent, with non-negative cue weights L2-regularized towards ``initial_model``.

    New cues also get an L1 penalty that a single occurrence cannot overcome, so words that only appear
    incidentally in toxic documents keep zero weight.
    """
    cues = rows["cues"].combine_chunks()
    cue_ids = cues.flatten().to_numpy()
    doc_indices = cues.value_parent_indices().to_numpy()
    all_values = rows["amounts"].combine_chunks().flatten().to_numpy()
    order = np.argsort(cue_ids, kind="stable")
    groups = np.split(
        order, np.searchsorted(cue_ids[order], np.arange(1, len(initial_model.weights)))
    )
    columns = {
        cue: (doc_indices[idx], all_values[idx])
        for cue, idx in zip(initial_model.weights, groups)
        if len(idx)
    }
    labels = rows["toxic"].to_numpy()
    length_terms = rows["length_term"].to_numpy()
    all_docs = np.arange(len(rows))
    log_odds = np.full(len(rows), initial_model.bias)
    for cue, (indices, values) in columns.items():
        log_odds[indices] += initial_model.weights[cue] * values

    def update_weight(
        weight: float,
        column: tuple,
        prior: float,
        bounds: tuple[float, float],
        l1: float = 0.0,
    ) -> float:
        indices, values = column
        scores = 0.5 + 0.5 * np.tanh(log_odds[indices] / 2)
        gradient = (
            values @ (scores - labels[indices])
            + _PULL_TO_BUILT_IN * (weight - prior)
            + l1
        )
        hessian = values**2 @ (scores * (1 - scores)) + _PULL_TO_BUILT_IN
        new_weight = float(
            np.clip(weight - np.clip(gradient / hessian, -max_step, max_step), *bounds)
        )
        log_odds[indices] += (new_weight - weight) * values
        return new_weight

    weights = dict(initial_model.weights)
    bias = initial_model.bias
    length_weight = 0.0
    for iteration in range(_COORDINATE_DESCENT_PASSES):
        max_step = 4 / (4 + iteration)
        # Most candidates have zero weight and cannot overcome the L1 penalty; one sparse product screens them all.
        residuals = labels - 0.5 - 0.5 * np.tanh(log_odds / 2)
        gains = np.bincount(cue_ids, all_values * residuals[doc_indices], len(weights))
        for (cue, prior), gain in zip(initial_model.weights.items(), gains.tolist()):
            if cue in columns and (prior or weights[cue] or gain > _COST_OF_NEW_CUE):
                l1 = 0.0 if prior else _COST_OF_NEW_CUE
                weights[cue] = update_weight(
                    weights[cue], columns[cue], prior, (0, np.inf), l1
                )
        bias = update_weight(
            bias, (all_docs, np.ones(len(rows))), initial_model.bias, (-np.inf, np.inf)
        )
        length_weight = update_weight(
            length_weight, (all_docs, length_terms), 0.0, (0, 1)
        )
    return ToxicityModel(
        {cue: weight for cue, weight in weights.items() if weight > 0},
        bias,
        length_weight,
    )


def _length_term(text: str) -> float:
    """Return a length penalty that offsets chance matches in long texts, capped so padding cannot hide abuse."""
    char_count = len(text) - sum(map(text.count, " \t\r\n"))
    return -log1p(min(char_count, _GREAT_LENGTH) / _USUAL_LENGTH)


def _normalize_text(text: str) -> str:
    """Lowercase the text and normalize apostrophes, preserving the number of code points."""
    return text.replace("’", "'").replace("İ", "i").lower()


class _CueExtractor:
    """Runs the grammar over texts using a model's cues."""

    def __init__(self, grammar: Transducer, model: ToxicityModel) -> None:
        self._grammar, self._model = grammar, model
        self._classify = lru_cache(maxsize=1 << 18)(self._class_and_cues)
        self._numbers = {cue: cue_id for cue_id, cue in enumerate(model.weights)}
        self._spotter = ahocorasick.Automaton()
        for cue in model.weights:
            self._spotter.add_word(cue.rstrip("*"), len(cue.rstrip("*")))
        self._spotter.make_automaton()

    def assess(self, texts: pa.Array) -> list[dict]:
        model, results = self._model, []
        for text in texts.to_pylist():
            clauses = []
            for start, end, matches in self._clauses(text):
                weighted = [
                    (factor * sum(map(model.weights.get, cues)), kind)
                    for kind, factor, cues in matches
                ]
                weight = sum(weight for weight, _ in weighted)
                clauses.append(
                    {
                        "start": start,
                        "end": end,
                        "kind": max(weighted)[1],
                        "weight": weight,
                    }
                )
            log_odds = (
                model.bias
                + model.length_weight * _length_term(text)
                + sum(c["weight"] for c in clauses)
            )
            results.append(
                {"score": 0.5 + 0.5 * tanh(log_odds / 2), "clauses": clauses}
            )
        return results

    def evidence(self, texts: pa.Array) -> list[tuple]:
        """Return sparse features for each text: the length term, cue ids and summed grammar weight per cue."""
        results = []
        for text in texts.to_pylist():
            features = Counter()
            for _, _, matches in self._clauses(text):
                for _, factor, cues in matches:
                    features.update(dict.fromkeys(cues, factor))
            results.append(
                (
                    _length_term(text),
                    list(map(self._numbers.get, features)),
                    list(features.values()),
                )
            )
        return results

    def _class_and_cues(self, token: str) -> tuple[str, list[str]]:
        is_known = token in TOKEN_CLASSES
        cues = [
            cue
            for cue in ([token] if is_known else _get_word_cues(token))
            if cue in self._model.weights
        ]
        return TOKEN_CLASSES.get(token, INSULT if cues else WORD), cues

    def _has_cue(self, text: str) -> bool:
        """Check whether any word may start with a cue. Text without a cue cannot produce a match."""
        hits = self._spotter.iter(text) if self._model.weights else ()
        return any(
            end_index < length or not text[end_index - length].isalpha()
            for end_index, length in hits
        )

    def _clauses(
        self, text: str
    ) -> Iterator[tuple[int, int, list[tuple[str, float, list[str]]]]]:
        """Yield ``(start, end, matches)`` for each matched clause, where a match is ``(kind, weight, cues)``."""
        text, start, clauses = _normalize_text(text), 0, []
        for paragraph_end in (
            _PARAGRAPH_END.finditer(text) if self._has_cue(text) else ()
        ):
            # Skip clauses with no cue or quotation mark, since they leave the transducer state unchanged.
            paragraph_clauses = _CLAUSE.finditer(text, start, paragraph_end.start())
            relevant = (
                clause
                for clause in paragraph_clauses
                if self._has_cue(clause[0]) or _QUOTE.search(clause[0])
            )
            clauses += self._matched(
                [
                    token
                    for clause in relevant
                    for token in _TOKEN.finditer(text, *clause.span())
                ]
            )
            start = paragraph_end.end()
        definite_factors = [
            factor
            for _, _, matches in clauses
            for kind, factor, _ in matches
            if kind != POSSIBLE_ABUSE
        ]
        scales = dict.fromkeys(FINDINGS, 1.0) | {
            POSSIBLE_ABUSE: min(1.0, max(definite_factors, default=0.0))
        }
        for start, end, matches in clauses if definite_factors else ():
            yield start, end, [
                (kind, factor * scales[kind], cues) for kind, factor, cues in matches
            ]

    def _matched(self, tokens: list[re.Match]) -> Iterator[tuple[int, int, list]]:
        classes = [self._classify(token[0]) for token in tokens]
        outputs = self._grammar.run(symbol for symbol, _ in classes)
        start, matches, violence_cues = None, [], []
        for token, (symbol, cues), (kind, factor) in zip(tokens, classes, outputs):
            start = token.start() if start is None else start
            if symbol == VIOLENCE:
                violence_cues = cues
            if kind in FINDINGS and (
                match_cues := violence_cues if kind == THREAT else cues
            ):
                matches.append((kind, factor, match_cues))
            if symbol == STOP or token is tokens[-1]:
                if matches:
                    yield start, token.end(), matches
                start, matches = None, []
