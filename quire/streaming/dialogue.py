"""Scripted dialogues: per key, pair each reply with the pending prompt.

A script is a list of prompts. The i-th reply of a key (in reply order)
answers prompt i and is followed by prompt i + 1; once the script has no next
prompt, further replies emit nothing and the key stays finished.

Replies may arrive late and out of order, and only the first ``len(script) - 1``
replies in reply order ever emit. The state of a key therefore keeps exactly
those replies seen so far (bounded by the script, however large the key), and
a late reply that sorts earlier pushes the last one out. Every batch re-emits
the full answer of each touched key, so the output is merged by key into a
stored table rather than appended; the final table equals what an in-order
replay of all replies gives. State lives in the checkpoint and is kept for
finished keys, so their count grows with the number of keys.

Skew: before the shuffle by key, every input partition keeps only the first
``len(script) - 1`` replies of each key that reaches that many (a top-k
partial aggregate with bounded memory), so a key with millions of replies
sends about that many rows per partition to its task, and the state function
trims as it reads.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupStateTimeout

from quire.session import ship_package


def _plain(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item"):
        return v.item()
    return v


def _sort_key(order_values):
    return tuple((v is None, 0 if v is None else v) for v in order_values)


def scripted_dialogue(stream: DataFrame, key: str, order: Sequence[str], reply: str,
                      prompts: str, out_order: str, distinct_id: str | None = None) -> DataFrame:
    """Streaming answers ``key, out_order, reply, asked, emitted`` per key.

    ``order`` sorts a key's replies (nulls last); ``prompts`` is an
    ``array<string>`` column carrying the key's script on every row;
    ``distinct_id`` (optional) names a column whose repeated values are one
    reply delivered twice. Use with output mode ``update`` and merge by key.
    """
    ship_package(stream.sparkSession)
    order = list(order)
    cols = list(dict.fromkeys([key, *order, reply, prompts, out_order]
                              + ([distinct_id] if distinct_id else [])))
    key_type = stream.schema[key].dataType.simpleString()
    out_type = stream.schema[out_order].dataType.simpleString()
    output_schema = (f"{key} {key_type}, {out_order} {out_type}, {reply} string, "
                     "asked string, emitted string")

    def trim(rows, script):
        if distinct_id:
            seen, unique = set(), []
            for r in rows:
                if r["id"] not in seen:
                    seen.add(r["id"])
                    unique.append(r)
            rows = unique
        if script is None:
            return rows
        return sorted(rows, key=lambda r: _sort_key(r["o"]))[:max(len(script) - 1, 0)]

    def step(key_values, batches, state):
        saved = json.loads(state.get[0]) if state.exists else {"p": None, "rows": []}
        script, rows = saved["p"], saved["rows"]
        for pdf in batches:
            for rec in pdf.to_dict("records"):
                if script is None and rec[prompts] is not None:
                    script = [str(p) for p in rec[prompts]]
                rows.append({"o": [_plain(rec[c]) for c in order],
                             "id": _plain(rec[distinct_id]) if distinct_id else None,
                             "out": _plain(rec[out_order]), "r": _plain(rec[reply])})
            rows = trim(rows, script)
        rows = trim(rows, script) if script is not None else []
        state.update((json.dumps({"p": script, "rows": rows}),))
        yield pd.DataFrame({
            key: [key_values[0]] * len(rows),
            out_order: [r["out"] for r in rows],
            reply: [r["r"] for r in rows],
            "asked": [script[i] for i in range(len(rows))],
            "emitted": [script[i + 1] for i in range(len(rows))],
        })

    narrowed = stream.select(*cols)
    reduced = narrowed.mapInPandas(_first_replies(key, order, prompts, distinct_id), narrowed.schema)
    return reduced.groupBy(key).applyInPandasWithState(
        step, output_schema, "saved string", "Update", GroupStateTimeout.NoTimeout)


def _first_replies(key: str, order: list[str], prompts: str, distinct_id: str | None):
    """Drop replies that can never be answered before the shuffle.

    Only the first ``len(script) - 1`` replies of a key in reply order can
    emit, so each Arrow batch is reduced to those per key. The state function
    trims again across batches.
    """
    def reduce(pdf: pd.DataFrame) -> pd.DataFrame:
        if distinct_id:
            pdf = pdf.drop_duplicates(subset=[key, distinct_id])
        pdf = pdf.sort_values([key, *order], na_position="last", kind="stable")
        limit = pdf[prompts].map(lambda p: 0 if p is None else max(len(p) - 1, 0))
        rank = pdf.groupby(key, sort=False).cumcount()
        return pdf[rank < limit]

    return lambda batches: map(reduce, batches)
