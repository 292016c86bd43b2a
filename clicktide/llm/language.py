"""Language identification by cross-parsing entropy (Ziv and Merhav, 1993), using suffix automata."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from clicktide.llm.sampling import fit_in_task, sample_texts
from clicktide.llm.words import lower_case_stream
from clicktide.llm.workers import make_text_udf

UNDETERMINED = "und"
MAX_MODEL_BYTES = 512 << 20
_PASSAGE_BYTES = 256
_LANE_BYTES = 251
_CHUNK_BYTES = 2 << 20
_PARSER_CACHE_BYTES = 96 << 20
_END, _SPACE = 0, 32
_LETTERS_ONLY = bytes(
    byte if byte >= 128 or chr(byte).isalpha() else _SPACE for byte in range(256)
)


def normalise(texts: pa.Array) -> np.ndarray:
    """Encode texts as lower-case, null-terminated UTF-8, collapsing each run of ASCII non-letters to one space."""
    content, offsets = lower_case_stream(texts)
    stream = np.frombuffer(bytearray(content).translate(_LETTERS_ONLY), np.uint8)
    stream[offsets[1:] - 1] = _END
    return stream[(stream != _SPACE) | np.concatenate([[False], stream[:-1] > _SPACE])]


class SuffixAutomaton:
    """The minimal automaton that accepts every substring of a reference text (Blumer et al., 1985)."""

    def __init__(self, reference: bytes) -> None:
        edges: list[dict[int, int]] = [{}]
        suffix_links, lengths, last = [-1], [0], 0
        for byte in reference:
            state, last = last, len(edges)
            edges.append({})
            suffix_links.append(0)
            lengths.append(lengths[state] + 1)
            while state >= 0 and byte not in edges[state]:
                edges[state][byte], state = last, suffix_links[state]
            if state < 0:
                continue
            suffix_links[last] = target = edges[state][byte]
            if lengths[target] > lengths[state] + 1:
                clone = len(edges)
                edges.append(dict(edges[target]))
                suffix_links.append(suffix_links[target])
                lengths.append(lengths[state] + 1)
                suffix_links[target] = suffix_links[last] = clone
                while state >= 0 and edges[state][byte] == target:
                    edges[state][byte], state = clone, suffix_links[state]
        self.states = len(edges)
        self.reference_bytes = len(reference)
        transitions = [
            (state, *edge)
            for state, outgoing in enumerate(edges)
            for edge in outgoing.items()
        ]
        self.edges = np.array(transitions, np.int32).reshape(-1, 3)


class CrossParser:
    """Greedily splits texts into the longest phrases an automaton accepts. Each unseen byte is a separate phrase."""

    def __init__(self, automaton: SuffixAutomaton) -> None:
        sources, labels, targets = automaton.edges.T
        alphabet = np.unique(labels)
        columns = np.zeros(256, np.uint8)
        columns[alphabet] = np.arange(1, len(alphabet) + 1)
        self._columns = columns.tobytes()
        # Each transition table entry is twice the next state's row offset, plus 1 if a phrase starts at this byte.
        # Missing transitions fall back to the initial state's entry.
        width = len(alphabet) + 1
        initial_row = np.ones(width, np.int32)
        initial_row[columns[labels[sources == 0]]] += 2 * width * targets[sources == 0]
        self.table = np.tile(initial_row, automaton.states)
        self.table[sources * width + columns[labels]] = 2 * width * targets + (
            sources == 0
        )

    def phrase_starts(self, stream: np.ndarray) -> np.ndarray:
        """Return a per-byte mask that is 1 at each phrase start. Distances between ones are the longest-match lengths.

        The stream is split into lanes that are parsed in lockstep. Each lane is then reparsed from the previous lane's
        final state until it converges with its first parse, so the result matches a single sequential pass.
        """
        padded = (stream.tobytes() + bytes(-len(stream) % _LANE_BYTES)).translate(
            self._columns
        )
        symbols = np.ascontiguousarray(
            np.frombuffer(padded, np.uint8).reshape(-1, _LANE_BYTES).T
        )
        entries = np.empty(symbols.shape, np.int32)
        entry = np.zeros(symbols.shape[1], np.int32)
        for step, column in enumerate(symbols):
            entries[step] = entry = self.table.take((entry >> 1) + column)

        lanes = np.arange(1, symbols.shape[1])
        entry = entry[:-1]
        for step, column in enumerate(symbols):
            entry = self.table.take((entry >> 1) + column[lanes])
            differs = entry != entries[step, lanes]
            lanes, entry = lanes[differs], entry[differs]
            entries[step, lanes] = entry
            if not len(lanes):
                break

        # On periodic text the two parses may never converge. Fall back to byte-by-byte parsing after those lanes.
        parsed = memoryview(entries.T.ravel())
        table = memoryview(self.table)
        for pos in ((lanes + 1) * _LANE_BYTES).tolist():
            while pos < len(stream) and parsed[pos] != (
                entry := table[(parsed[pos - 1] >> 1) + padded[pos]]
            ):
                parsed[pos], pos = entry, pos + 1
        return np.asarray(parsed)[: len(stream)] & 1


@dataclass(frozen=True)
class LanguageModel:
    """One automaton per language, sorted by language name."""

    languages: list[str]
    automata: list[SuffixAutomaton]


class LanguageIdentifier:
    """Applies a model within one task. Parsers are cached up to a size limit; the rest are rebuilt for each chunk."""

    def __init__(self, model: LanguageModel) -> None:
        self._model = model
        self._kept: list[CrossParser] = []

    def phrase_counts(self, texts: pa.Array) -> np.ndarray:
        """Return a matrix of phrase counts with one row per text and one column per language."""
        stream = normalise(texts)
        starts = np.concatenate([[0], np.flatnonzero(stream == _END)[:-1] + 1])
        counts = np.empty((len(texts), len(self._model.automata)), np.int64)
        for index in range(counts.shape[1]):
            counts[:, index] = (
                np.add.reduceat(
                    self._parser(index).phrase_starts(stream), starts, dtype=np.int32
                )
                - 1
            )
        return counts

    def _parser(self, index: int) -> CrossParser:
        if index < len(self._kept):
            return self._kept[index]
        parser = CrossParser(self._model.automata[index])
        if sum(cached.table.nbytes for cached in self._kept) < _PARSER_CACHE_BYTES:
            self._kept.append(parser)
        return parser

    def __call__(self, texts: pa.Array) -> pa.Array:
        labels = np.array([*self._model.languages, UNDETERMINED], object)
        best_index = np.full(len(texts), -1)
        score = np.zeros(len(texts))
        if self._model.languages:
            # Weight phrases by the bits needed to encode a reference position, to normalise for reference length.
            phrase_bits = np.log2(
                [automaton.reference_bytes + 256 for automaton in self._model.automata]
            )
            costs = self.phrase_counts(texts) * phrase_bits / phrase_bits.mean()
            has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            best_index = np.where(has_letter, costs.argmin(axis=1), -1)
            score = has_letter / np.exp(costs.min(axis=1, keepdims=True) - costs).sum(
                axis=1
            )
        return pa.StructArray.from_arrays(
            [pa.array(labels[best_index], pa.string()), score], ["language", "score"]
        )


def fit_languages(
    labelled: DataFrame,
    reference_bytes: int = 1 << 16,
    sample_texts_per_language: int = 256,
    sample_bytes_per_language: int = 1 << 20,
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageModel:
    """Build each language's automaton from up to ``reference_bytes`` of evenly spaced passages in a bounded sample.

    Rows with no label or no letters are ignored, and duplicate texts count once.
    """
    examples = labelled.where(col(text_column).rlike(r"\p{L}")).select(
        text_column, col(label_column).cast("string")
    )
    sample = sample_texts(
        examples.toDF("text", "label"),
        sample_texts_per_language,
        sample_bytes_per_language,
    )
    return fit_in_task(sample, partial(_build_model, reference_bytes=reference_bytes))


def _build_model(
    texts: Sequence[str], sorted_labels: Sequence[str], reference_bytes: int
) -> LanguageModel:
    languages, automata = [], []
    for language, examples in groupby(
        zip(sorted_labels, texts), key=lambda example: example[0]
    ):
        languages.append(language)
        automata.append(
            SuffixAutomaton(
                _build_reference_text([text for _, text in examples], reference_bytes)
            )
        )
        if sum(automaton.edges.nbytes for automaton in automata) > MAX_MODEL_BYTES:
            raise ValueError(
                "The model is too large to send to the executors; lower reference_bytes"
            )
    return LanguageModel(languages, automata)


def _build_reference_text(texts: Sequence[str], max_bytes: int) -> bytes:
    joined = (
        normalise(pa.array(texts, pa.large_string())).tobytes().replace(b"\0", b" ")
    )
    if len(joined) <= max_bytes:
        return joined
    starts = np.linspace(
        0, len(joined), max(max_bytes // _PASSAGE_BYTES, 1), endpoint=False
    ).astype(int)
    return b"".join(joined[start : start + _PASSAGE_BYTES] for start in starts)


def identify_language(
    documents: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the language with the lowest normalised phrase count for the full text, and ``lang_score``.

    The score is the predicted language's probability under a softmax over the negated counts. Ties are broken by
    language name. Null texts and texts without letters get ``und`` with a score of 0, as does every text if the model
    has no languages. Existing columns with these names are overwritten; all other columns and all rows are preserved.
    No shuffle is required.
    """
    prediction = make_text_udf(
        lambda: LanguageIdentifier(model), "language string, score double", _CHUNK_BYTES
    )(text_column)
    return documents.withColumns(
        {"lang_pred": prediction["language"], "lang_score": prediction["score"]}
    )


def keep_languages(
    documents: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Filter to documents in one of ``languages`` (default: all in the model) scoring at least ``min_score``."""
    allowed_languages = pa.array(
        model.languages if languages is None else languages, pa.string()
    )

    def make_predicate():
        identifier = LanguageIdentifier(model)

        def should_keep(texts: pa.Array) -> pa.Array:
            language, score = identifier(texts).flatten()
            return pc.and_(
                pc.is_in(language, allowed_languages),
                pc.greater_equal(score, min_score),
            )

        return should_keep

    return documents.where(
        make_text_udf(make_predicate, "boolean", _CHUNK_BYTES)(text_column)
    )
