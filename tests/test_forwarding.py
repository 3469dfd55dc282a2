"""Paths of forwarding wallets against following them one by one. The made-up links hold chains, trees and circles."""

from __future__ import annotations

import collections
import random

from ledgerline.operators.forwarding import collectors, forwarders
from ledgerline.operators.holdings import ZERO_ADDRESS, counted_transfers
from ledgerline.plans import common


def followed(links):
    found = {}
    for wallet in links:
        path = [wallet]
        while path[-1] in links and links[path[-1]] not in path:
            path.append(links[path[-1]])
        end = path[-1]
        if end in links:  # the next one was passed before
            end = min(path[path.index(links[end]):])
        found[wallet] = (links[wallet], end, path.index(end))
    return found


def check(rows, links):
    rows = rows.collect()
    assert {r.wallet: (r.forwards_to, r.collector, r.steps) for r in rows} == followed(links) and len(rows) == len(links)


def test_chains_trees_and_circles(spark):
    choice = random.Random(4)
    links = {f"c{i:03d}": f"c{i + 1:03d}" for i in range(70)}
    links |= {f"r{i:02d}": f"r{(i + 1) % 11:02d}" for i in range(11)} | {"a": "b", "b": "a", "z1": "z2", "z2": "r05", "y": "c030"}
    links |= {f"t{i}": f"t{choice.randint(0, 60)}" for i in range(50)}
    links = {a: b for a, b in links.items() if a != b}
    frame = lambda pairs: spark.createDataFrame(list(pairs.items()), "wallet string, forwards_to string")
    check(collectors(frame(links)), links)
    check(collectors(frame({"a": "b"})), {"a": "b"})
    assert collectors(frame(links).limit(0)).isEmpty()


def test_forwarding_wallets_of_the_source_tables(spark, sf01):
    t, k = common.transfers(spark, sf01), common.tokens(spark, sf01)
    sent, received = collections.defaultdict(set), set()
    for r in counted_transfers(t, k).collect():
        ends = r.from_address, r.to_address
        if int(r.value) and None not in ends and ZERO_ADDRESS not in ends and ends[0] != ends[1]:
            sent[ends[0]].add(ends[1])
            received.add(ends[1])
    links = {a: next(iter(b)) for a, b in sent.items() if len(b) == 1 and a in received}
    assert links
    check(collectors(forwarders(t, k)), links)
