"""Exact top-k search over sparse non-negative vectors using a block-max inverted index.

See Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (SIGIR 2011), and Mallia,
Suel and Tonellotto, "Faster Learned Sparse Retrieval with Block-Max Pruning" (SIGIR 2024).
"""

import numpy as np

from wattlake.llm.arrays import RaggedArray
from wattlake.session import register_module_by_value

register_module_by_value(__name__)

INITIAL_BATCH_BLOCKS = 8


class BlockMaxIndex:
    """Posting lists split into one segment per block of ``block_size`` vectors, with each segment's maximum weight."""

    def __init__(
        self,
        terms: RaggedArray,
        weights: np.ndarray,
        n_terms: int,
        block_size: int = 32,
    ):
        self.n_vectors = len(terms.sizes)
        self.n_blocks = -(-self.n_vectors // block_size)
        order = np.argsort(terms.values, kind="stable")
        self.vectors = terms.owners[order]
        self.weights = weights[order]
        segment_keys, starts = np.unique(
            terms.values[order] * self.n_blocks + self.vectors // block_size,
            return_index=True,
        )
        term_ids, self.blocks = np.divmod(segment_keys, max(self.n_blocks, 1))
        self.postings = RaggedArray(
            np.arange(len(order)), np.append(starts, len(order))
        )
        self.maxima = RaggedArray(self.weights, self.postings.bounds).reduced(
            np.maximum
        )
        self.cuts = RaggedArray.grouped(np.arange(len(segment_keys)), term_ids, n_terms)

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the IDs and scores of the ``k`` vectors with the largest positive inner products, highest first.

        Blocks are scored in descending order of their upper bounds, in batches that double in size,
        until no remaining bound reaches the k-th best score. Ties are broken by the lower vector ID.
        """
        segments = self.cuts.take(terms)
        query_weights = np.repeat(weights, segments.sizes)
        blocks = self.blocks[segments.values]
        upper_bounds = np.bincount(
            blocks, query_weights * self.maxima[segments.values], self.n_blocks
        )
        top_ids = np.empty(0, np.int64)
        scores = np.empty(0)
        batch_size = INITIAL_BATCH_BLOCKS
        pending_blocks = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]
        while len(pending_blocks):
            in_batch = np.zeros(self.n_blocks, bool)
            in_batch[pending_blocks[:batch_size]] = True
            segment_mask = in_batch[blocks]
            postings = self.postings.take(segments.values[segment_mask])
            partial_scores = (
                np.repeat(query_weights[segment_mask], postings.sizes)
                * self.weights[postings.values]
            )
            candidate_ids, inverse = np.unique(
                self.vectors[postings.values], return_inverse=True
            )
            top_ids = np.append(top_ids, candidate_ids)
            scores = np.append(scores, np.bincount(inverse, partial_scores))
            top_k = np.lexsort((top_ids, -scores))[:k]
            top_ids, scores = top_ids[top_k], scores[top_k]
            pending_blocks = pending_blocks[batch_size:]
            batch_size = 2 * batch_size
            if len(top_ids) == k:
                pending_blocks = pending_blocks[
                    upper_bounds[pending_blocks] >= scores[-1]
                ]
        return top_ids, scores
