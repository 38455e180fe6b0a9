"""Large images are resized, and leave their task, a part at a time."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tessera.operators import features


def test_resized_images_leave_in_small_parts():
    images = [[float(i % 7)] * 4 if i % 5 else None for i in range(1000)]
    batch = pa.RecordBatch.from_pydict({"id": list(range(1000)), "image": pa.array(images, pa.list_(pa.float64()))})
    parts = list(features.resized(iter([batch]), "image", 2, 2, 8, [0.0], [1.0], 1.0))
    assert max(len(p) for p in parts) <= features.IMAGES
    got = pa.Table.from_batches(parts).to_pydict()
    assert got["id"] == list(range(1000))
    for i, (image, out) in enumerate(zip(images, got["image"])):
        assert out is None if image is None else np.allclose(out, [i % 7] * 64)
