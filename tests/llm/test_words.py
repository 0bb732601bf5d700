import numpy as np

from showroom.llm.words import text_order


def test_one_sort_orders_as_two_do():
    draw = np.random.default_rng(3)
    text = np.repeat(np.arange(700), 20)
    spread = draw.integers(0, 2**64, len(text), np.uint64)
    close = draw.integers(0, 40, len(text)).astype(np.uint64)  # differ in their lowest bits only
    for values in (spread, close, spread[:0]):
        of = text[:len(values)]
        found, wanted = text_order(of, values), np.lexsort((values, of))
        assert (of[found] == of[wanted]).all() and (values[found] == values[wanted]).all()
