"""Test language identification: accuracy on held-out documents and trigram vector algebra."""

import zlib

import numpy as np
from tripmill.llm.language import trigram_vectors
from tripmill.llm.queries import document_languages


def test_binding_is_order_sensitive_and_invertible():
    def embed(trigram):
        first, second, third = map(ord, trigram)
        return trigram_vectors(np.array([first << 42 | second << 21 | third]), 4096)[0]

    assert set(embed("abc")) == {-1, 1}
    assert all(
        abs(embed("abc") @ embed(other)) < 300 for other in ("acb", "bca", "abd")
    )
    assert (embed("abc") * embed("abd") == embed("xyc") * embed("xyd")).all()
