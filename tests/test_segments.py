import random

import numpy as np
import pytest
from rivulet.plans.delivery import delivery_fill_price_median, delivery_shop_segments


def check_segments(rows: list[tuple], k: int) -> None:
    """``rows`` are (segment, features...): no empty segment, equal features together, at most 1% nearer to another mean."""
    features, segments = np.array([r[1:] for r in rows], float), np.array([r[0] for r in rows])
    different = {tuple(f) for f in features}
    assert sorted(set(segments)) == list(range(min(k, len(different))))
    assert len({(s, *f) for s, f in zip(segments, map(tuple, features), strict=True)}) == len(different)
    means = np.array([features[segments == n].mean(0) for n in range(segments.max() + 1)])
    distances = ((features[:, None] - means) ** 2).sum(2)
    assert (distances[np.arange(len(rows)), segments] > distances.min(1) + 1e-12).mean() <= 0.01


def test_merchants_are_segmented(spark, sf_mid, odd_dir):
    for data_dir in (sf_mid, odd_dir):
        out = delivery_shop_segments(spark, data_dir)
        assert out.dtypes == [("id", "string"), ("segment", "int"), ("receive_scaled", "double"), ("price_scaled", "double"), ("good_share", "double")]
        rows = out.collect()
        assert len({r["id"] for r in rows}) == len(rows) <= delivery_fill_price_median(spark, data_dir).count()
        check_segments([tuple(r)[1:] for r in rows], 5)
        for scaled in ("receive_scaled", "price_scaled"):
            assert (min(r[scaled] for r in rows), max(r[scaled] for r in rows)) == (0.0, 1.0)
