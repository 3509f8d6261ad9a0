"""Find licence texts and notices in documents by patience alignment with templates.

Words that occur exactly once in both a text window and a template are anchors. The longest subsequence of anchors in
the same order on both sides is kept. The process repeats on the gaps between them, where more words become unique.
A template's coverage is the fraction of its words that are aligned.

In a long document few words are unique, and scattered matches would inflate the coverage. Each template is therefore
aligned only with windows of about its own length that contain enough of its longest words to reach the minimum coverage.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections.abc import Hashable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillage.llm.blocks import TextBlock, Words, decoded, map_text_blocks
from tillage.llm.license_templates import TEMPLATES, LicenseTemplate

_FINDINGS_SCHEMA = "array<struct<start: int, end: int, license: string, form: string, coverage: double>>"
# Allowance for inserted words, such as names and list numbers, as a fraction of the template length.
_INSERTION_RATIO = 0.25


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Return `doc_id`, sorted `licenses` and `findings` for each row of `docs`, including duplicates and null ids.

    A finding has `start` and `end` character offsets, the `license`, the template's `form` and its `coverage`. Case,
    punctuation and line breaks are ignored. Among overlapping findings, the one with the highest score (aligned words
    minus missing words) is kept, with ties broken by template order. Null and empty texts produce empty lists.
    The scan requires no shuffle.
    """
    if not 0 < min_coverage <= 1:
        raise ValueError("the coverage must be above 0 and at most 1")
    findings_df = docs.select(
        "doc_id",
        map_text_blocks(
            _LicenseScanner(templates, min_coverage), _FINDINGS_SCHEMA, "text"
        ).alias("findings"),
    )
    return findings_df.select(
        "doc_id",
        F.sort_array(F.array_distinct("findings.license")).alias("licenses"),
        "findings",
    )


def patience_alignment(
    template: Sequence[Hashable], text: Sequence[Hashable]
) -> dict[int, int]:
    """Map the index of each aligned word in `template` to its index in `text`. The alignment preserves word order."""
    alignment = {}
    gaps = [(0, len(template), 0, len(text))]
    while gaps:
        start, end, text_start, text_end = gaps.pop()
        # Matching words adjacent to an aligned word do not need to be unique.
        while (
            0 < start < end
            and text_start < text_end
            and template[start] == text[text_start]
        ):
            alignment[start] = text_start
            start, text_start = start + 1, text_start + 1
        while start < end < len(template) and text_start < text_end:
            if template[end - 1] != text[text_end - 1]:
                break
            end, text_end = end - 1, text_end - 1
            alignment[end] = text_end

        template_unique, text_unique = _unique_word_positions(
            template, start, end
        ), _unique_word_positions(text, text_start, text_end)
        if anchors := _longest_increasing_subsequence(
            [
                (i, text_unique[word])
                for word, i in template_unique.items()
                if word in text_unique
            ]
        ):
            alignment.update(anchors)
            gap_bounds = pairwise(
                [(start - 1, text_start - 1), *anchors, (end, text_end)]
            )
            gaps += [
                (left[0] + 1, right[0], left[1] + 1, right[1])
                for left, right in gap_bounds
                if right[0] - left[0] > 1
            ]
    return alignment


def _unique_word_positions(
    words: Sequence[Hashable], start: int, end: int
) -> dict[Hashable, int]:
    positions = {}
    for i in range(start, end):
        positions[words[i]] = None if words[i] in positions else i
    return {word: i for word, i in positions.items() if i is not None}


def _longest_increasing_subsequence(
    pairs: Sequence[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return the longest subsequence of pairs with increasing second elements, using patience sorting."""
    pile_tops, chains = [], []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        chains[pile : pile + 1] = [(pair, chains[pile - 1] if pile else None)]
    longest = []
    chain = chains[-1] if chains else None
    while chain:
        pair, chain = chain
        longest.append(pair)
    return longest[::-1]


class _CompiledTemplate:
    """A template encoded as word ids, with a prefilter that selects candidate text windows for alignment."""

    def __init__(
        self,
        template: LicenseTemplate,
        words: list[int],
        cue_order: np.ndarray,
        min_coverage: float,
    ) -> None:
        self.template, self.words = template, words
        segment_offsets = TextBlock(
            re.split(r"[{}]", template.wording)
        ).words.firsts.tolist()
        self._phrases = [
            range(start, end) for start, end in list(pairwise(segment_offsets))[1::2]
        ]
        self._may_miss = len(words) - math.ceil(round(min_coverage * len(words), 9))
        # A match lacks at most `_may_miss` words of any template subset. The longest words are the most selective cues.
        cues = sorted(cue_order[: 2 * self._may_miss + 1].tolist())
        self._cues, self._cues_needed = {words[i] for i in cues}, len(
            cues
        ) - self._may_miss
        max_insertions = math.ceil(_INSERTION_RATIO * len(words))
        # How many words a match can extend before and after its first cue.
        self._before = cues[self._may_miss] + max_insertions
        self._after = len(words) - cues[0] + max_insertions
        self._stride = max_insertions // 2

    def matches(
        self, codes: np.ndarray, postings: Sequence[np.ndarray], words: Words
    ) -> Iterator[tuple[int, int, int]]:
        """Yield the first word index, last word index and aligned word count of each match in a block."""
        last_match_end = next_cue_start = 0
        for cue in self._first_cues(postings).tolist():
            if cue < max(last_match_end, next_cue_start):
                continue
            text_idx = words.owners(cue)
            start = max(cue - self._before, words.firsts[text_idx], last_match_end)
            end = min(cue + self._after + self._stride, words.firsts[text_idx + 1])
            next_cue_start = min(cue + self._stride + 1, end)
            alignment = patience_alignment(self.words, codes[start:end].tolist())
            if len(self.words) - len(alignment) <= self._may_miss and self._has_phrases(
                alignment
            ):
                last_match_end = start + max(alignment.values()) + 1
                yield start + min(alignment.values()), last_match_end - 1, len(
                    alignment
                )

    def _first_cues(self, postings: Sequence[np.ndarray]) -> np.ndarray:
        required_postings = [
            postings[self.words[i]] for phrase in self._phrases for i in phrase
        ]
        if not all(map(len, required_postings)):
            return np.empty(0, int)
        cues = np.sort(np.concatenate([postings[word] for word in self._cues]))
        cues = cues[
            np.searchsorted(cues, cues + self._after) - np.arange(len(cues))
            >= self._cues_needed
        ]
        for positions in required_postings:
            cues = cues[
                np.searchsorted(positions, cues + self._after)
                > np.searchsorted(positions, cues - self._before)
            ]
        return cues

    def _has_phrases(self, alignment: dict[int, int]) -> bool:
        return all(
            i in alignment and alignment[i] - i == alignment[phrase[0]] - phrase[0]
            for phrase in self._phrases
            for i in phrase
        )


class _LicenseScanner:
    """A callable that returns the licence findings for each text in a batch."""

    def __init__(
        self, templates: Sequence[LicenseTemplate], min_coverage: float
    ) -> None:
        words = TextBlock([template.wording for template in templates]).words
        if not np.diff(words.firsts).all():
            raise ValueError("a template needs at least one word")
        self._spellings = pc.utf8_lower(words.spellings).unique()
        codes = self._codes(words)
        lengths = words.ends - words.starts
        self._patterns = [
            _CompiledTemplate(
                template,
                codes[span].tolist(),
                np.argsort(-lengths[span], kind="stable"),
                min_coverage,
            )
            for template, span in zip(
                templates, map(slice, words.firsts, words.firsts[1:])
            )
        ]

    def __call__(self, texts: list[bytes]) -> list[list[tuple]]:
        block = TextBlock(decoded(texts))
        words = block.words
        codes = self._codes(block.words)
        known_positions = np.flatnonzero(codes >= 0)
        known_positions = known_positions[
            np.argsort(codes[known_positions], kind="stable")
        ]
        postings = np.split(
            known_positions,
            np.searchsorted(codes[known_positions], np.arange(1, len(self._spellings))),
        )
        matches = [
            (pattern, *match)
            for pattern in self._patterns
            for match in pattern.matches(codes, postings, words)
        ]

        findings = [[] for _ in texts]
        is_matched = np.zeros(len(codes), bool)
        for pattern, first, last, num_aligned in sorted(
            matches, key=lambda match: len(match[0].words) - 2 * match[3]
        ):
            if not is_matched[first : last + 1].any():
                is_matched[first : last + 1] = True
                text_idx = words.owners(first)
                offsets = block.characters_before(
                    np.array(
                        [block.bounds[text_idx], words.starts[first], words.ends[last]]
                    )
                )
                start, end = (offsets[1:] - offsets[0]).tolist()
                license_id, form, _ = pattern.template
                findings[text_idx].append(
                    (start, end, license_id, form, num_aligned / len(pattern.words))
                )
        return [sorted(text_findings) for text_findings in findings]

    def _codes(self, words: Words) -> np.ndarray:
        """Return each word's index in the template vocabulary, or -1 if it is out of vocabulary."""
        return (
            pc.index_in(pc.utf8_lower(words.spellings), self._spellings)
            .fill_null(-1)
            .to_numpy()[words.codes]
        )
