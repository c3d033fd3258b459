"""Near-duplicate vectors against all pairs."""

import numpy as np

from tablescope.llm.vectors import near_vectors


def rows():
    draw = np.random.default_rng(5)
    made = []
    for center in draw.standard_normal((25, 32)):
        for spread in (0, 0, 0.05, 0.2, 0.25, 0.3):
            made.append((center + spread * draw.standard_normal(32)).astype(np.float32).tolist())
    chain = np.zeros((12, 32))
    for k in range(12):
        chain[k, :2] = np.cos(k * 0.3), np.sin(k * 0.3)
    made += chain.tolist()
    out = [(1000 - k, v, k % 3 if k < 150 else 7) for k, v in enumerate(made)]
    odd = [None, [], [0.0] * 32, [float("nan")] + [1.0] * 31, [float("inf")] * 32, [None] + [1.0] * 31, [1.0] * 16, [1.0] * 16]
    return out + [(2000 + k, v, 0) for k, v in enumerate(odd)] + [(3000, made[0], None), (3001, made[0], None)]


def plain(rows):
    links = {i: set() for i, *_ in rows}
    sound = [(i, np.array(v, float), l) for i, v, l in rows if v and l is not None and None not in v and np.isfinite(v).all() and np.any(v)]
    for i, v, l in sound:
        for j, w, m in sound:
            if i < j and l == m and len(v) == len(w) and v @ w / np.sqrt((v @ v) * (w @ w)) >= 0.93:
                links[i].add(j)
                links[j].add(i)
    return links


def component(links, i):
    seen, todo = {i}, [i]
    while todo:
        new = links[todo.pop()] - seen
        seen |= new
        todo += new
    return min(seen)


def test_links_and_components_equal_all_pairs(spark):
    data = rows()
    frame = spark.createDataFrame([(*r, "x") for r in data], "vec_id long, embedding array<float>, label int, component_id string")
    links = plain([(i, None if v is None else [None if x is None else float(np.float32(x)) for x in v], l) for i, v, l in data])
    for block in (1000, 3):
        got = {r.vec_id: r for r in near_vectors(frame, block=block).collect()}
        assert len(got) == len(data)
        expected = sum(map(len, links.values()))
        assert all(got[i].n_links <= len(links[i]) for i in links)
        assert sum(r.n_links for r in got.values()) >= 0.97 * expected
        right = sum(got[i].component_id == component(links, i) for i in links)
        assert right >= 0.97 * len(data)
        assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())


def test_empty_table(spark):
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
