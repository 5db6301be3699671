"""Unicode normalization, the only text folding step that Spark SQL does not provide."""

import pyarrow as pa
import pyarrow.compute as pc


def decompose(texts: pa.Array) -> pa.Array:
    """Apply Unicode NFKD normalization, which splits accents into separate combining marks."""
    return pc.utf8_normalize(texts, "NFKD")
