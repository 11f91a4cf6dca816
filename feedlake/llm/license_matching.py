"""License detection using cosine similarity of sparse TF-IDF vectors.

Terms are hashed unigrams and bigrams, weighted by inverse document frequency over the corpus. A
license notice can appear anywhere in a text and range from a few words to a page, so templates are
compared with both passages (whole texts, paragraphs and lines) and arbitrary word windows.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from feedlake.llm.tasks import map_batches
from feedlake.llm.texts import (
    ALPHANUMERIC,
    lengths_to_offsets,
    lookup_sorted,
    flatten,
    folded,
    hash_ngrams,
    hash_words,
    offsets_to_parent_indices,
    split_batches,
    split_words,
)
from feedlake.sources.datasets import create_inline_table

TERM_BITS = 20
MAX_TEMPLATE_CHARS = 16 << 20

_NUM_TERMS = 1 << TERM_BITS
_TERMS_PER_STRIPE = 1 << 12
_PASSAGES_PER_BATCH = 256
_WINDOWS_PER_BATCH = 1 << 17
_ROUNDING_DIGITS = 6
_MATCH_TYPE = pa.struct(
    {"weight": pa.float64(), "similarity": pa.float64(), "license": pa.string()}
)


def match_licenses(
    files: DataFrame, templates: Sequence[tuple[str, str]], min_similarity: float
) -> DataFrame:
    """Return ``doc_id``, ``path`` and ``matches`` for each row, with one match per license notice.

    Each match holds the ``license`` and ``similarity`` of the closest template. Its ``weight`` is
    the dot product of the notice and template vectors, which grows with the amount of shared text.
    """
    if sum(len(text) for _, text in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError("the templates are too large to send to every executor")
    spark = files.sparkSession
    text = folded(col("text")).alias("text")
    templates_df = create_inline_table(
        spark, templates, {"license": "STRING", "text": "STRING"}
    )
    texts = files.select(col("doc_id").cast("long"), "path", text)
    match_partition = partial(
        _match_batches,
        templates=spark.sparkContext.broadcast(
            templates_df.select("license", text).toArrow()
        ),
        idf=spark.sparkContext.broadcast(
            _inverse_document_frequencies(texts.select("text"))
        ),
        min_similarity=min_similarity,
    )
    match_type = "STRUCT<weight: DOUBLE, similarity: DOUBLE, license: STRING>"
    return map_batches(
        texts,
        match_partition,
        f"doc_id BIGINT, path STRING, matches ARRAY<{match_type}>",
    )


class Match(NamedTuple):
    """A word span with its cosine similarity and dot product against a template."""

    cosine: float
    weight: float
    template: int
    start: int
    end: int


@dataclass(frozen=True)
class Terms:
    """Hashed terms for a batch of texts. All bounds are word offsets from the batch start."""

    words: np.ndarray
    pairs: np.ndarray
    text_bounds: np.ndarray
    paragraph_bounds: np.ndarray
    line_bounds: np.ndarray
    is_sentence_bound: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Terms":
        """Tokenize texts. Lines without words, such as empty comment lines, separate paragraphs."""
        data, bounds = flatten(texts)
        tokens, starts = split_words(data, bounds, ALPHANUMERIC)
        hashes = hash_words(tokens)
        unigrams, bigrams = (
            (ngrams >> np.uint64(64 - TERM_BITS)).view(np.int64)
            for ngrams in (hashes, hash_ngrams(hashes, (0, 1)))
        )
        text_bounds = np.searchsorted(starts, bounds)
        newlines = np.searchsorted(starts, np.flatnonzero(data == ord("\n")))
        paragraph_bounds = np.union1d(
            text_bounds, newlines[1:][newlines[1:] == newlines[:-1]]
        )
        line_bounds = np.union1d(text_bounds, newlines)
        terminators = np.flatnonzero(
            np.logical_or.reduce([data[:-1] == char for char in b".!?"])
        )
        is_sentence_bound = np.zeros(len(unigrams) + 1, bool)
        is_sentence_bound[
            np.searchsorted(starts, terminators[~ALPHANUMERIC[data[terminators + 1]]])
        ] = True
        is_sentence_bound[line_bounds] = True
        return cls(
            unigrams,
            bigrams,
            text_bounds,
            paragraph_bounds,
            line_bounds,
            is_sentence_bound,
        )

    def between(self, start: int, end: int) -> np.ndarray:
        """Return a span's unigrams and bigrams, interleaved in text order."""
        term_ids = np.empty(2 * (end - start) - 1, np.int64)
        term_ids[::2], term_ids[1::2] = (
            self.words[start:end],
            self.pairs[start : end - 1],
        )
        return term_ids

    def counts(self, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return sparse term frequencies as arrays of span index, term ID and count."""
        span_ids, positions = _expand_ranges(starts, ends)
        has_next = positions + 1 < ends[span_ids]
        high_bits = span_ids << TERM_BITS
        keys = [
            high_bits | self.words[positions],
            high_bits[has_next] | self.pairs[positions[has_next]],
        ]
        keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        return keys >> TERM_BITS, keys & (_NUM_TERMS - 1), counts

    def norms(
        self, starts: np.ndarray, ends: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Return the L2 norm of the term weights in each span."""
        unigram_sums, bigram_sums = (
            np.append(0, np.cumsum(np.square(weights[term_ids], dtype=float)))
            for term_ids in (self.words, self.pairs)
        )
        bigram_starts, bigram_ends = np.minimum(
            [starts, np.maximum(starts, ends - 1)], len(self.pairs)
        )
        return np.sqrt(
            (unigram_sums[ends] - unigram_sums[starts])
            + (bigram_sums[bigram_ends] - bigram_sums[bigram_starts])
        )

    def passages(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield start and end offsets for texts, then paragraphs, then lines."""
        for bounds in (self.text_bounds, self.paragraph_bounds, self.line_bounds):
            yield bounds[:-1], bounds[1:]

    def paragraph_runs(
        self, starts: np.ndarray, max_ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the multi-paragraph spans that begin at each start, up to its maximum end."""
        first_indices = np.searchsorted(self.paragraph_bounds, starts)
        stop_indices = np.searchsorted(self.paragraph_bounds, max_ends, side="right")
        has_runs = (self.paragraph_bounds[first_indices] == starts) & (
            stop_indices > first_indices + 2
        )
        runs, end_indices = _expand_ranges(
            first_indices[has_runs] + 2, stop_indices[has_runs]
        )
        return starts[has_runs][runs], self.paragraph_bounds[end_indices]

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.text_bounds, positions, side="right") - 1


class TemplateIndex:
    """Inverted index from each term to the templates containing it and its L2-normalized weights.

    A term's weight is its IDF times the square root of its count. A vector's squared norm is thus
    a sum over the passage's term occurrences, so prefix sums give it in constant time.
    """

    def __init__(self, licenses: Sequence[str], texts: pa.Array, idf: np.ndarray):
        self._licenses, self._idf = licenses, idf
        terms = Terms.of(texts)
        self._words = np.split(terms.words, terms.text_bounds[1:-1])
        self._names: dict[int, list[np.ndarray]] = {}
        templates, term_ids, weights = self._vectors(terms, *next(terms.passages()))
        self._norms = np.sqrt(np.bincount(templates, weights**2, len(texts)))
        order = np.argsort(term_ids, kind="stable")
        self._templates = templates[order]
        self._weights = (weights / self._norms[templates])[order]
        self._terms, posting_counts = np.unique(term_ids, return_counts=True)
        self._bounds = lengths_to_offsets(posting_counts)
        self._known_idf = np.zeros_like(idf)
        self._known_idf[term_ids] = idf[term_ids]
        self._largest_shares = np.zeros_like(idf)
        np.maximum.at(self._largest_shares, term_ids[order], self._weights**2)

    def notices(self, terms: Terms, min_similarity: float) -> Iterator[Match]:
        """Yield the best match for each license notice.

        Slightly longer or shorter spans also match, possibly against a related license. A match is
        therefore suppressed if better matches cover more than half its overlap with its template.
        """
        passages = self._hopeful_passages(terms, min_similarity)
        matches = list(self._passage_matches(terms, *passages, min_similarity))
        for starts, ends in self._hopeful_windows(terms, min_similarity):
            runs = terms.paragraph_runs(starts, ends)
            matches += self._passage_matches(terms, *runs, min_similarity)
            matches += self._window_matches(terms, starts, ends, min_similarity)
        is_covered = np.zeros(2 * len(terms.words), bool)
        for match in sorted(matches, key=lambda m: (-m.cosine, -m.weight, m)):
            span_covered = is_covered[2 * match.start : 2 * match.end - 1]
            sq_weights = self._idf[terms.between(match.start, match.end)] ** 2
            if sq_weights[span_covered].sum() <= match.cosine**2 * sq_weights.sum() / 2:
                span_covered[:] = True
                yield match

    def _hopeful_passages(
        self, terms: Terms, min_similarity: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Prune passages by a cosine upper bound: the fraction of their norm in template terms."""
        starts, ends = map(np.concatenate, zip(*terms.passages()))
        norms, known_norms = (
            terms.norms(starts, ends, idf) for idf in (self._idf, self._known_idf)
        )
        is_candidate = (known_norms > 0) & (known_norms >= min_similarity * norms)
        return starts[is_candidate], ends[is_candidate]

    def _passage_matches(
        self, terms: Terms, starts: np.ndarray, ends: np.ndarray, min_similarity: float
    ) -> Iterator[Match]:
        """Yield the best template match for each passage that meets ``min_similarity``."""
        for offset in range(0, len(starts), _PASSAGES_PER_BATCH):
            spans = [
                bounds[offset : offset + _PASSAGES_PER_BATCH]
                for bounds in (starts, ends)
            ]
            for start, end, norm, products in zip(
                *spans, *self._norms_and_products(terms, *spans)
            ):
                best = products.argmax()
                if (
                    products[best]
                    and (cosine := round(products[best] / norm, _ROUNDING_DIGITS))
                    >= min_similarity
                ):
                    weight = round(products[best] * self._norms[best], _ROUNDING_DIGITS)
                    yield Match(cosine, weight, best, start, end)

    def _hopeful_windows(
        self, terms: Terms, min_similarity: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidate window starts and their maximum ends, in batches of nearby windows.

        Shared terms must account for enough of both the window's norm and the template's. A window
        is cut off once even the largest template would cover too small a fraction of it.
        """
        if not len(terms.words) or not len(self._terms):
            return
        min_overlap = _min_overlap_fraction(min_similarity)
        term_ids = terms.between(0, len(terms.words))
        sq_sums = _prefix_sums(np.square(self._idf[term_ids], dtype=float))
        slack = (
            _prefix_sums(np.square(self._known_idf[term_ids], dtype=float))
            - min_overlap * sq_sums
        )
        coverage = _prefix_sums(self._largest_shares[term_ids])
        # Even indices hold the prefix sum before a word; odd indices hold the sum including it.
        suffix_max = np.maximum.accumulate(slack[1::2][::-1])[::-1]
        starts = np.flatnonzero(suffix_max >= slack[::2])
        max_sq_norm = self._norms.max() ** 2 / min_overlap
        ends = np.minimum.reduce(
            [
                terms.text_bounds[terms.rows_at(starts) + 1],
                np.searchsorted(-suffix_max, -slack[2 * starts], side="right"),
                np.searchsorted(
                    sq_sums[1::2], sq_sums[2 * starts] + max_sq_norm, side="right"
                ),
            ]
        )
        is_candidate = (ends > starts) & (
            coverage[2 * ends - 1] - coverage[2 * starts] >= min_overlap
        )
        starts = starts[is_candidate]
        ends = ends[is_candidate]
        for group in np.split(
            np.arange(len(starts)), np.flatnonzero(starts[1:] >= ends[:-1]) + 1
        ):
            batch_size = _WINDOWS_PER_BATCH // (ends[group] - starts[group]).max(
                initial=1
            )
            batch_size = min(max(batch_size, 1), _PASSAGES_PER_BATCH)
            for offset in range(0, len(group), batch_size):
                indices = group[offset : offset + batch_size]
                yield starts[indices], ends[indices]

    def _window_matches(
        self,
        terms: Terms,
        starts: np.ndarray,
        max_ends: np.ndarray,
        min_similarity: float,
    ) -> Iterator[Match]:
        """Yield the best window for each start and template, if it meets ``min_similarity``.

        To avoid false positives from sentence fragments, a window must contain words that identify
        the license, and must span whole lines or sentences if it has fewer words than the template.
        """
        min_overlap = _min_overlap_fraction(min_similarity)
        term_ids = terms.between(starts[0], max_ends.max())
        unique_terms, codes = np.unique(term_ids, return_inverse=True)
        term_indices, postings = self._postings(unique_terms)
        template_ids = self._templates[postings]
        weights = self._weights[postings]
        candidates = np.flatnonzero(
            np.bincount(template_ids, weights**2) >= min_overlap
        )
        if not len(candidates):
            return
        # One row per window start, and one column per term or word at which the window may end.
        offsets = 2 * (starts - starts[0])
        steps = np.arange(2 * (max_ends - starts).max() - 1)
        positions = np.minimum(offsets[:, None] + steps, len(term_ids) - 1)
        idf = self._idf[term_ids].astype(float)[positions]
        counts = _running_counts(codes, positions)
        weight_deltas = (np.sqrt(counts) - np.sqrt(counts - 1)) * idf
        ends = starts[:, None] + steps[::2] // 2 + 1
        sq_norms = np.where(
            ends <= max_ends[:, None], np.cumsum(idf**2, axis=1)[:, ::2], np.inf
        )
        norms = np.sqrt(sq_norms)
        min_sq_norms = sq_norms.min(axis=0)
        is_boundary = terms.is_sentence_bound
        is_aligned = is_boundary[starts, None] & is_boundary.take(ends, mode="clip")
        for template in candidates.tolist():
            # A longer window could only match by repeating terms more often than the template does.
            max_sq_norm = self._norms[template] ** 2 / min_overlap
            width = min_sq_norms.searchsorted(max_sq_norm, side="right")
            unit_vector = np.zeros(len(unique_terms))
            in_template = template_ids == template
            unit_vector[term_indices[in_template]] = weights[in_template]
            contributions = (
                weight_deltas[:, : 2 * width]
                * unit_vector[codes][positions[:, : 2 * width]]
            )
            products = contributions.cumsum(axis=1)[:, ::2]
            cosines = (products / norms[:, :width]).round(_ROUNDING_DIGITS)
            is_match = (
                (cosines >= min_similarity)
                & (products > 0)
                & (sq_norms[:, :width] <= max_sq_norm)
            )
            num_shorter = min(len(self._words[template]) - 1, width)
            is_match[:, :num_shorter] &= is_aligned[:, :num_shorter]
            if not is_match.any():
                continue
            for keywords in self._naming_words(template):
                keyword_counts = lengths_to_offsets(
                    lookup_sorted(keywords, term_ids)[0]
                )
                is_match &= (
                    keyword_counts[positions[:, : 2 * width : 2] + 1]
                    > keyword_counts[offsets, None]
                )
            rows = np.flatnonzero(is_match.any(axis=1))
            best = rows, (cosines * is_match)[rows].argmax(axis=1)
            match_weights = (products[best] * self._norms[template]).round(
                _ROUNDING_DIGITS
            )
            columns = (
                cosines[best],
                match_weights,
                np.full(len(rows), template),
                starts[rows],
                ends[best],
            )
            yield from map(Match, *(column.tolist() for column in columns))

    def _naming_words(self, template: int) -> list[np.ndarray]:
        """Return keyword sets; a word from each distinguishes the template from other licenses."""
        if template not in self._names:
            template_words = frozenset(self._words[template].tolist())
            minimal_sets = []
            differences = {
                template_words.difference(words.tolist())
                for license_name, words in zip(self._licenses, self._words)
                if license_name != self._licenses[template]
            }
            for words in sorted(differences, key=len):
                if words and not any(other <= words for other in minimal_sets):
                    minimal_sets.append(words)
            self._names[template] = [np.array(sorted(words)) for words in minimal_sets]
        return self._names[template]

    def _norms_and_products(
        self, terms: Terms, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each passage's L2 norm and its dot product with each template's unit vector."""
        passages, term_ids, weights = self._vectors(terms, starts, ends)
        term_indices, postings = self._postings(term_ids)
        flat_indices = (
            passages[term_indices] * len(self._norms) + self._templates[postings]
        )
        contributions = weights[term_indices] * self._weights[postings]
        products = np.bincount(
            flat_indices, contributions, len(starts) * len(self._norms)
        )
        return np.sqrt(np.bincount(passages, weights**2)), products.reshape(
            len(starts), -1
        )

    def _postings(self, term_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the terms' postings as parallel arrays of ``term_ids`` index and posting index."""
        known_indices = np.flatnonzero(self._known_idf[term_ids])
        positions = np.searchsorted(self._terms, term_ids[known_indices])
        range_indices, postings = _expand_ranges(
            self._bounds[positions], self._bounds[positions + 1]
        )
        return known_indices[range_indices], postings

    def _vectors(
        self, terms: Terms, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        passages, term_ids, counts = terms.counts(starts, ends)
        return passages, term_ids, np.sqrt(counts) * self._idf[term_ids]


def _inverse_document_frequencies(texts: DataFrame) -> np.ndarray:
    """Compute IDF over all texts. Tasks build fixed-size count arrays, which are summed by stripe."""

    def sum_stripe_counts(partials: pa.Table) -> pa.Table:
        counts = sum(
            np.frombuffer(stripe.as_py(), np.int64) for stripe in partials["counts"]
        )
        return pa.table(
            {"stripe": partials["stripe"][:1], "counts": [counts.tobytes()]}
        )

    schema = "stripe BIGINT, counts BINARY"
    stripes = map_batches(texts, _count_document_frequencies, schema).groupBy("stripe")
    totals = np.zeros(_NUM_TERMS + 1, np.int64)
    for start, counts in stripes.applyInArrow(sum_stripe_counts, schema).collect():
        totals[start : start + _TERMS_PER_STRIPE] = np.frombuffer(counts, np.int64)
    return (1 + np.log((1 + totals[_NUM_TERMS]) / (1 + totals[:_NUM_TERMS]))).astype(
        np.float32
    )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the documents containing each term. The last element holds the total document count."""
    counts = np.zeros(_NUM_TERMS + 1, np.int64)
    for batch in split_batches(batches):
        terms = Terms.of(batch["text"])
        np.add.at(counts, terms.counts(*next(terms.passages()))[1], 1)
        counts[_NUM_TERMS] += len(batch)
    if counts[_NUM_TERMS]:
        starts = np.arange(0, len(counts), _TERMS_PER_STRIPE)
        stripes = [stripe.tobytes() for stripe in np.split(counts, starts[1:])]
        yield pa.record_batch({"stripe": starts, "counts": stripes})


def _match_batches(
    batches: Iterator[pa.RecordBatch],
    templates: Broadcast,
    idf: Broadcast,
    min_similarity: float,
) -> Iterator[pa.RecordBatch]:
    licenses = templates.value["license"].to_pylist()
    index = TemplateIndex(licenses, templates.value["text"].combine_chunks(), idf.value)
    for batch in split_batches(batches):
        terms, matches = Terms.of(batch["text"]), [set() for _ in range(len(batch))]
        for cosine, weight, template, start, _ in index.notices(terms, min_similarity):
            matches[terms.rows_at(start)].add((weight, cosine, licenses[template]))
        column = pa.array(
            [list(row_matches) for row_matches in matches], pa.list_(_MATCH_TYPE)
        )
        yield batch.select(["doc_id", "path"]).append_column("matches", column)


def _min_overlap_fraction(min_similarity: float) -> float:
    """Return the fraction of each squared norm that shared terms must cover, allowing for rounding."""
    return max(min_similarity - 10**-_ROUNDING_DIGITS, 10**-_ROUNDING_DIGITS) ** 2


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(values) + 1)
    np.cumsum(values, out=sums[1:], dtype=float)
    return sums


def _running_counts(codes: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return each code's running count within its row of ``positions``. Rows must be ascending."""
    totals = np.bincount(codes)
    rows = np.arange(len(positions))
    ranks = np.empty_like(codes)
    ranks[np.argsort(codes, kind="stable")] = _expand_ranges(
        np.ones_like(totals), totals + 1
    )[1]
    prior_counts = np.zeros((len(rows) + 1, len(totals)), np.int64)
    np.add.at(
        prior_counts,
        (positions[:, 0].searchsorted(np.arange(len(codes)), side="right"), codes),
        1,
    )
    return (
        ranks[positions] - prior_counts.cumsum(axis=0)[rows[:, None], codes[positions]]
    )


def _expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ``[start, end)`` ranges into parallel arrays of range index and value."""
    offsets = lengths_to_offsets(ends - starts)
    range_indices = offsets_to_parent_indices(offsets)
    return (
        range_indices,
        np.arange(len(range_indices)) + (starts - offsets[:-1])[range_indices],
    )
