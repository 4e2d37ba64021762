"""Plain sequential models of the per-user and per-device rules, one event at a time.

They are written from the rule text, independently of the window formulas, so the
property tests compare two different derivations of the same semantics.
"""

from __future__ import annotations

from collections import defaultdict

BOUNDARIES = ("applaunch", "wakeup")
QUIET = ("putback", "appclose")


def sessionise(rows, idle_ms=5000):
    """rows: dicts with seq, guid, sessionid, eventid, timestamp, pageId (property).

    Returns (context per seq, flags, heartbeats)."""
    by_user = defaultdict(list)
    for r in rows:
        by_user[r["guid"]].append(r)
    ctx, flags, beats = {}, [], []
    for guid, evs in by_user.items():
        evs.sort(key=lambda r: (r["timestamp"], r["seq"]))
        split = page = load = None
        for i, r in enumerate(evs):
            boundary = i == 0 or r["eventid"] in BOUNDARIES
            if boundary:
                split = f"{r['sessionid'] if r['sessionid'] is not None else 'null'}:{r['timestamp']}"
                load = r["timestamp"]
            elif r["eventid"] == "pageload":
                flags.append((guid, r["timestamp"], r["seq"], page, load))
                page, load = r.get("pageId"), r["timestamp"]
            ctx[r["seq"]] = (split, page, load)
            nxt = evs[i + 1]["timestamp"] if i + 1 < len(evs) else None
            if r["eventid"] not in QUIET and (nxt is None or nxt > r["timestamp"] + idle_ms):
                beats.append((guid, r["timestamp"] + idle_ms, r["seq"]))
    return ctx, flags, beats


def resolve_devices(rows, base=100000001):
    """rows: dicts with seq, deviceid, account, timestamp.  Returns (weights, inferred,
    temp ids): the final weight per (device, account), the leading account per anonymous
    seq (or None) and the temporary id per device."""
    by_dev = defaultdict(list)
    for r in rows:
        by_dev[r["deviceid"]].append(r)
    weights, inferred, firsts = {}, {}, []
    for dev, evs in by_dev.items():
        evs.sort(key=lambda r: (r["timestamp"], r["seq"]))
        w = {}
        for r in evs:
            acc = r["account"]
            if acc is not None and acc.strip() != "":
                for other in w:
                    if other != acc:
                        w[other] -= 1
                w[acc] = w.get(acc, 0) + 1
            else:
                best = None
                for a in sorted(w):
                    if w[a] > 0 and (best is None or w[a] > w[best]):
                        best = a
                inferred[r["seq"]] = best
        for a, v in w.items():
            weights[(dev, a)] = v
        first = evs[0]
        if first["account"] is None or first["account"].strip() == "":
            firsts.append((first["timestamp"], dev))
    temps = {dev: (base + i, ts) for i, (ts, dev) in enumerate(sorted(firsts))}
    return weights, inferred, temps


def page_visits(rows, idle_ms=5000):
    """Dwell per (guid, splitSessionId, pageId, pageLoadTime) from the sequential model."""
    ctx, flags, beats = sessionise(rows, idle_ms)
    by_seq = {r["seq"]: r for r in rows}
    times = defaultdict(list)
    for seq, (split, page, load) in ctx.items():
        if page is not None:
            times[(by_seq[seq]["guid"], split, page, load)].append(by_seq[seq]["timestamp"])
    for guid, ts, before_seq, page, load in flags:
        if page is not None:
            times[(guid, ctx[before_seq][0], page, load)].append(ts)
    for guid, ts, after_seq in beats:
        split, page, load = ctx[after_seq]
        if page is not None:
            times[(guid, split, page, load)].append(ts)
    return {k: max(v) - min(v) for k, v in times.items()}
