"""Detect benchmark contamination in documents using q-gram filtering and banded alignment.

Texts are normalized by lowercasing and collapsing each run of non-alphanumeric characters to a single space.
Each benchmark item is split into overlapping windows. A document *leaks* an item if it has a substring within
the edit budget of one of the windows.

By the q-gram lemma, a window of n characters that matches with k edits keeps at least ``n + 1 - q * (k + 1)`` of
its q-grams, and they lie on k + 1 adjacent diagonals. Shared q-grams are therefore counted in diagonal bands
that overlap by k, and only windows that reach the threshold in a band are aligned, within that band. There are no
false negatives. Based on Rasmussen, Stoye and Myers, "Efficient q-Gram Filters for Finding All Epsilon-Matches" (2006).

The benchmark is broadcast in blocks of bounded size. With a single block the corpus is not shuffled. With
several, only each block's matches are materialized, and they are joined back to the documents once.
"""

from collections.abc import Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass
from itertools import chain, islice

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    flatten,
    inline,
    lit,
    pmod,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
)

from billrelay.llm.arrays import distinct, lengths_to_offsets, ranges, iter_batch_slices
from billrelay.llm.batches import BatchFunction, map_texts, sanitize_text
from billrelay.operators.keyed import splittable_join
from billrelay.operators.ordered import add_running_totals
from billrelay.operators.rows import union_by_name
from billrelay.runtime import ScratchSpace, materialize, materialized

LEAKS_TYPE = "array<struct<item_id: long, start: int, end: int, edits: int>>"
_FINDING_COLUMNS = ("leaks", "short_items")

#: Maximum number of benchmark characters indexed at once. The index uses about 50 bytes per character.
BLOCK_CHARS = 4_000_000

_BATCH_BYTES = 1 << 19
_HITS_PER_BATCH = 1 << 20
_ALIGNMENTS_PER_BATCH = 1 << 12
_BAND_STEP = 16
_DOCUMENT_GAP, _ITEM_GAP, _SPACE = 0, 1, ord(" ")
_HASH_FACTOR = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LeakRule:
    """Leak detection thresholds. The defaults match about a dozen words of an item with up to 10% character edits.

    Windows of ``window`` characters start every ``step`` characters, and the last is aligned to the end of the item.
    A shorter item is a single window. Items under ``shortest`` characters can occur by chance, so they are matched
    exactly and reported separately from leaks.
    """

    q: int = 8
    window: int = 72
    step: int = 8
    shortest: int = 16

    def __post_init__(self) -> None:
        if not 1 <= self.q <= self.shortest <= self.window or self.step < 1:
            raise ValueError(
                "a rule needs 1 <= q <= shortest <= window and a positive step"
            )

    def edit_budget(self, length):
        """Return the maximum edit distance: one edit per q characters beyond ``shortest``."""
        return (length - self.shortest) // self.q

    @property
    def fewest_shared_grams(self) -> int:
        """The q-gram lemma's threshold, which holds for every window length under this edit budget."""
        return self.shortest + 1 - self.q


def mark_leaks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rule: LeakRule = LeakRule(),
    *,
    text_col: str = "text",
    output_cols: Sequence[str] = _FINDING_COLUMNS,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Add two ``output_cols`` with each document's leaks and short-item matches, sorted by ``item_id`` and ``start``.

    ``benchmark_df`` has ``item_id`` and ``text``. Overlapping matches of an item are merged into one leak; ``start``
    and ``end`` are zero-based code point offsets into the original text, and ``edits`` is the lowest edit distance
    among its windows. A short item is reported at its first occurrence that is not inside a longer word. A
    benchmark larger than ``block_chars`` characters requires one pass over the documents per block.

    Null or empty documents and items never match. Items are deduplicated, and a null ``item_id`` is reported as
    null. All rows are preserved, including duplicates. Existing columns named in ``output_cols`` are replaced.
    """
    df = docs_df.select(struct("*").alias("row"))
    broadcast = docs_df.sparkSession.sparkContext.broadcast
    text = F.col("row")[text_col]
    with closing(_iter_item_blocks(benchmark_df, block_chars)) as blocks:
        first_blocks = list(islice(blocks, 2))
        if len(first_blocks) == 1:
            marked_df = df.withColumn(
                "found", _find_leaks_in_block(text, broadcast(first_blocks[0]), rule)
            )
        else:
            keyed_df = df.withColumn("text_key", unhex(sha2(sanitize_text(text), 256)))
            matches_df = _find_leaks_by_text(
                keyed_df, text, map(broadcast, chain(first_blocks, blocks)), rule
            )
            marked_df = splittable_join(keyed_df, matches_df, "text_key", "left")
    passthrough_cols = [
        F.col("row")[name].alias(name)
        for name in docs_df.columns
        if name.lower() not in map(str.lower, output_cols)
    ]
    match_cols = (
        sort_array(coalesce(F.col("found")[field], array().cast(LEAKS_TYPE)))
        for field in _FINDING_COLUMNS
    )
    return marked_df.select(
        *passthrough_cols,
        *(col.alias(name) for col, name in zip(match_cols, output_cols, strict=True)),
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rule: LeakRule = LeakRule(),
    *,
    text_col: str = "text",
    short_items_too: bool = False,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return the rows in which :func:`mark_leaks` finds no leak, preserving all columns regardless of name.

    A match on a short item such as "yes" drops a row only if ``short_items_too`` is set.
    """
    df = docs_df.select(struct("*").alias("document"), F.col(text_col).alias("text"))
    n_matches = size("leaks") + (size("short_items") if short_items_too else 0)
    return (
        mark_leaks(df, benchmark_df, rule, block_chars=block_chars)
        .filter(n_matches == 0)
        .select("document.*")
    )


def _iter_item_blocks(benchmark_df: DataFrame, block_chars: int) -> Iterator[dict]:
    """Yield blocks of ``items`` of up to ``block_chars`` characters. A block's last item may run past the limit."""
    items_df = (
        benchmark_df.select(
            F.col("item_id").cast("long"), sanitize_text("text").alias("text")
        )
        .withColumn("size", F.length("text"))
        .filter(F.col("size") > 0)
        .distinct()
    )
    total_chars = items_df.agg(F.sum("size")).first()[0] or 0
    if total_chars <= block_chars:
        yield {"items": list(map(tuple, items_df.select("item_id", "text").collect()))}
        return
    bucket = pmod(F.hash("item_id", "text"), lit(total_chars // block_chars + 1))
    with materialized(
        add_running_totals(
            items_df, [], ["item_id", "text"], bucket, {"through": "size"}
        )
    ) as totals_df:
        for start in range(0, total_chars, block_chars):
            block_df = totals_df.filter(
                (F.col("through") - F.col("size")).between(
                    start, start + block_chars - 1
                )
            )
            if rows := block_df.select("item_id", "text").collect():
                yield {"items": list(map(tuple, rows))}


def _find_leaks_in_block(text: Column, items: Broadcast, rule: LeakRule) -> Column:
    """Return a struct column of the text's ``leaks`` and ``short_items`` for one block of benchmark items."""

    def init_task() -> BatchFunction:
        # Workers cache broadcast values across tasks, so the index built by the first task is reused.
        block = items.value
        block["index"] = block.get("index") or _QGramIndex(block["items"], rule)
        return block["index"].findings

    return map_texts(
        text,
        init_task,
        f"struct<leaks: {LEAKS_TYPE}, short_items: {LEAKS_TYPE}>",
        _BATCH_BYTES,
    )


def _find_leaks_by_text(
    df: DataFrame, text: Column, blocks: Iterator[Broadcast], rule: LeakRule
) -> DataFrame:
    """Materialize the matches from all blocks as ``found``, per ``text_key``. Texts without matches are omitted."""
    with ScratchSpace(df.sparkSession) as scratch:
        block_results = []
        for items in blocks:
            # Explode so that the filter does not evaluate the search UDF a second time.
            matches_df = df.select(
                "text_key", inline(array(_find_leaks_in_block(text, items, rule)))
            )
            block_results.append(
                scratch.keep(
                    matches_df.filter("size(leaks) + size(short_items) > 0").distinct()
                )
            )
            items.unpersist()
        merged = struct(
            *(flatten(collect_list(field)).alias(field) for field in _FINDING_COLUMNS)
        )
        return materialize(
            union_by_name(block_results).groupBy("text_key").agg(merged.alias("found"))
        )


def _build_normalization_table() -> np.ndarray:
    """Build a lookup table that maps alphanumeric code points to lowercase and all others to a space."""
    code_points = np.arange(0x110000, dtype=np.uint32)
    characters = code_points.view("U1")
    table = np.where(np.char.isalnum(characters), code_points, np.uint32(_SPACE))
    uppercase = np.flatnonzero(np.char.istitle(characters) & (table != _SPACE))
    table[uppercase] = [
        ord(chr(code_point).lower()[0]) for code_point in uppercase.tolist()
    ]
    return table


def _is_inside_word(text: str, pos: int) -> bool:
    """Return whether ``pos`` is inside a word. In caseless scripts such as Chinese, any position is a word boundary."""
    return all(
        character.islower() or character.isdigit()
        for character in text[pos - 1 : pos + 1]
    )


class _NormalizedTexts:
    """Normalized texts concatenated into one array, with separators that no alignment can cross within budget."""

    def __init__(
        self,
        texts: Sequence[str],
        normalization_table: np.ndarray,
        gap: int,
        gap_symbol: int,
    ) -> None:
        joined = ("\0" * gap).join(["", *texts, ""])
        symbols = normalization_table[np.frombuffer(joined.encode("utf-32-le"), "<u4")]
        gap_offsets = lengths_to_offsets([len(text) + gap for text in texts])
        symbols[gap_offsets[:, None] + np.arange(gap)] = gap_symbol
        self.origins = np.flatnonzero(
            (symbols != _SPACE) | (np.roll(symbols, 1) > _SPACE)
        )
        self.symbols = symbols[self.origins]
        self.text_origins = gap_offsets[:-1] + gap
        self.starts, self.ends = np.searchsorted(
            self.origins, [self.text_origins, gap_offsets[1:]]
        )
        self.ends -= self.symbols[self.ends - 1] == _SPACE
        self.symbols[self.ends] = gap_symbol

    def as_text(self) -> str:
        """Decode all symbols into a single string."""
        return self.symbols.tobytes().decode("utf-32-le")

    def gram_hashes(self, q: int, bits: int) -> np.ndarray:
        """Hash the q-gram at every position. Collisions only produce extra candidates."""
        n_grams = max(0, len(self.symbols) - q + 1)
        hashes = np.zeros(n_grams, np.uint32)
        for offset in range(q):
            hashes += self.symbols[offset : offset + n_grams]
            hashes *= _HASH_FACTOR
        return hashes >> (32 - bits)

    def locate(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Map spans of the array to their text index and their start and end offsets in the original text."""
        text_idx = np.searchsorted(self.starts, ends) - 1
        first = self.origins[np.maximum(starts, self.starts[text_idx])]
        last = self.origins[np.minimum(ends, self.ends[text_idx]) - 1]
        return (
            text_idx,
            first - self.text_origins[text_idx],
            last + 1 - self.text_origins[text_idx],
        )


class _QGramIndex:
    """Index of the q-grams and windows in one block of benchmark items."""

    def __init__(self, items: list[tuple], rule: LeakRule) -> None:
        self._rule = rule
        self._most_edits = rule.edit_budget(rule.window)
        self._band_step = max(_BAND_STEP, self._most_edits)
        self._folding = _build_normalization_table()
        self._item_ids = [item_id for item_id, _ in items]
        normalized = _NormalizedTexts(
            [text for _, text in items], self._folding, 1, _ITEM_GAP
        )
        self._symbols = normalized.symbols
        # Offset that keeps diagonals positive, large enough that positions in different bands cannot collide.
        self._span = len(normalized.symbols) + rule.window + self._band_step
        lengths = normalized.ends - normalized.starts
        meets_min_length = lengths >= rule.shortest

        self._bits = int(np.clip(len(normalized.symbols).bit_length() + 4, 10, 23))
        positions = ranges(normalized.starts, (lengths - rule.q + 1) * meets_min_length)
        hashes = normalized.gram_hashes(rule.q, self._bits)[positions]
        self._places = positions[np.argsort(hashes)]
        self._first_place = lengths_to_offsets(
            np.bincount(hashes, minlength=1 << self._bits)
        ).astype(np.int32)
        self._occurs = np.diff(self._first_place) > 0

        max_offsets = np.maximum(lengths - rule.window, 0)
        n_windows = (-(-max_offsets // rule.step) + 1) * meets_min_length
        item_idx = self._window_item = np.repeat(np.arange(len(items)), n_windows)
        self._window_start = normalized.starts[item_idx] + np.minimum(
            ranges(0 * n_windows, n_windows) * rule.step, max_offsets[item_idx]
        )
        self._window_end = self._window_start + np.minimum(
            lengths[item_idx], rule.window
        )

        self._short_items = ahocorasick.Automaton()
        joined = normalized.as_text()
        for i in np.flatnonzero((lengths > 0) & ~meets_min_length).tolist():
            pattern = joined[normalized.starts[i] : normalized.ends[i]]
            if pattern not in self._short_items:
                self._short_items.add_word(pattern, (len(pattern), []))
            self._short_items.get(pattern)[1].append(self._item_ids[i])
        self._short_items.make_automaton()

    def findings(self, texts: pa.Array) -> list[tuple[list[dict], list[dict]]]:
        docs = _NormalizedTexts(
            texts.to_pylist(), self._folding, self._most_edits + 1, _DOCUMENT_GAP
        )
        return list(zip(self._leaks(docs), self._exact_matches(docs), strict=True))

    def _exact_matches(self, docs: _NormalizedTexts) -> list[list[dict]]:
        matches: list[list[dict]] = [[] for _ in docs.starts]
        if not len(self._short_items):
            return matches
        joined = docs.as_text()
        for doc_matches, doc_start, doc_end in zip(
            matches, docs.starts.tolist(), docs.ends.tolist()
        ):
            seen = set()
            for last_pos, (length, item_ids) in self._short_items.iter(
                joined[doc_start:doc_end]
            ):
                start, end = doc_start + last_pos + 1 - length, doc_start + last_pos + 1
                if joined[start:end] not in seen and not any(
                    _is_inside_word(joined, pos) for pos in (start, end)
                ):
                    seen.add(joined[start:end])
                    _, (orig_start,), (orig_end,) = docs.locate(
                        np.array([start]), np.array([end])
                    )
                    doc_matches += [
                        {
                            "item_id": item_id,
                            "start": orig_start,
                            "end": orig_end,
                            "edits": 0,
                        }
                        for item_id in item_ids
                    ]
        return matches

    def _leaks(self, docs: _NormalizedTexts) -> list[list[dict]]:
        matches = set()
        for bands, windows in self._candidates(docs):
            for offset in range(0, len(bands), _ALIGNMENTS_PER_BATCH):
                batch = slice(offset, offset + _ALIGNMENTS_PER_BATCH)
                for window, starts, ends, edits in self._align(
                    docs.symbols, bands[batch], windows[batch]
                ):
                    doc_idx, starts, ends = docs.locate(starts, ends)
                    matches.update(
                        zip(
                            *(
                                x.tolist()
                                for x in (
                                    doc_idx,
                                    self._window_item[window],
                                    starts,
                                    ends,
                                    edits,
                                )
                            )
                        )
                    )

        leaks: list[list[dict]] = [[] for _ in docs.starts]
        current_key, leak = None, {}
        for doc_idx, item_idx, start, end, edits in sorted(matches):
            if (doc_idx, item_idx) == current_key and start <= leak["end"]:
                leak.update(end=max(end, leak["end"]), edits=min(edits, leak["edits"]))
            else:
                current_key = doc_idx, item_idx
                leak = {
                    "item_id": self._item_ids[item_idx],
                    "start": start,
                    "end": end,
                    "edits": edits,
                }
                leaks[doc_idx].append(leak)
        return leaks

    def _candidates(
        self, docs: _NormalizedTexts
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bands and windows that meet the q-gram threshold. Hits are expanded in bounded, overlapping batches."""
        hashes = docs.gram_hashes(self._rule.q, self._bits)
        doc_pos = np.flatnonzero(self._occurs[hashes])
        bucket_starts = self._first_place[hashes[doc_pos]]
        counts = self._first_place[hashes[doc_pos] + 1] - bucket_starts
        for batch in iter_batch_slices(counts, _HITS_PER_BATCH):
            batch = slice(
                batch.start,
                np.searchsorted(
                    doc_pos,
                    doc_pos[batch.stop - 1] + self._rule.window + self._most_edits,
                ),
            )
            item_pos = self._places[ranges(bucket_starts[batch], counts[batch])]
            yield self._dense_windows(
                np.repeat(doc_pos[batch], counts[batch]) - item_pos + self._span,
                item_pos,
            )

    def _dense_windows(
        self, diagonals: np.ndarray, item_pos: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        rule = self._rule
        bands = diagonals // self._band_step
        hits = bands * self._span + item_pos
        in_previous_band = diagonals - bands * self._band_step < self._most_edits
        hits = distinct(np.concatenate([hits, hits[in_previous_band] - self._span]))

        last_hits = hits[rule.fewest_shared_grams - 1 :]
        span_lengths = last_hits - hits[: len(last_hits)] + rule.q
        dense_idx = np.flatnonzero(span_lengths <= rule.window)
        bands, starts = np.divmod(hits[dense_idx], self._span)
        first_windows = np.searchsorted(
            self._window_end, starts + span_lengths[dense_idx]
        )
        n_windows = np.maximum(
            np.searchsorted(self._window_start, starts, "right") - first_windows, 0
        )
        return np.divmod(
            distinct(ranges(bands * self._span + first_windows, n_windows)), self._span
        )

    def _align(
        self, symbols: np.ndarray, bands: np.ndarray, windows: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Align all candidates together, row by row, and yield window, start, end and edits for those within budget.

        Each dynamic programming cell encodes ``edits * band width + starting diagonal``.
        """
        width = self._band_step + self._most_edits
        diagonal = np.arange(width, dtype=np.int32)[:, None]
        lengths = self._window_end[windows] - self._window_start[windows]
        band_starts = self._window_start[windows] + bands * self._band_step - self._span
        cells = np.repeat(diagonal, len(windows), axis=1)
        row = 0
        while len(windows):
            expected = self._symbols[self._window_start[windows] + row]
            next_cells = cells + (
                symbols.take(band_starts + row + diagonal, mode="clip") != expected
            ) * np.int32(width)
            np.minimum(next_cells[:-1], cells[1:] + width, out=next_cells[:-1])
            cells = (
                np.minimum.accumulate(next_cells - diagonal * width) + diagonal * width
            )
            row += 1

            edits, start_diag = np.divmod(cells.min(axis=0), width)
            within_budget = edits <= self._rule.edit_budget(lengths)
            if (done := within_budget & (lengths == row)).any():
                end_diag = cells[:, done].argmin(axis=0)
                yield windows[done], band_starts[done] + start_diag[done], band_starts[
                    done
                ] + row + end_diag, edits[done]
            if not (active := within_budget & (lengths > row)).all():
                windows = windows[active]
                lengths = lengths[active]
                band_starts = band_starts[active]
                cells = np.ascontiguousarray(cells[:, active])
