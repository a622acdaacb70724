"""A plain sequential model of the ingest, message by message, for checking the Spark job.

It walks messages in arrival order with dictionaries, exactly as the rules
read, and returns the same three results as the Spark jobs.  Only for small
test tables.
"""

from __future__ import annotations

import json
import re
from datetime import datetime, timezone
from zoneinfo import ZoneInfo

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?\s*(Z|[+-]\d{2}(:?\d{2})?)?$")
URL = re.compile(r"^(https?|ftp)://[^\s/?#]+[^\s]*$", re.IGNORECASE)
ZONE = ZoneInfo("Asia/Novosibirsk")
ABSENT = object()


def _time(text):
    if not isinstance(text, str) or not ISO.match(text):
        return None
    t = re.sub(r"\s+(?=(Z|[+-]\d{2}(:?\d{2})?)$)", "", text).replace("Z", "+00:00")
    t = re.sub(r"([+-]\d{2})(\d{2})$", r"\1:\2", t)
    t = re.sub(r"([+-]\d{2})$", r"\1:00", t)
    if "." in t:
        head, frac = t.split(".", 1)
        m = re.match(r"(\d+)(.*)", frac)
        t = f"{head}.{m.group(1)[:6].ljust(6, '0')}{m.group(2)}"
    try:
        d = datetime.fromisoformat(t)
    except ValueError:
        return None
    if d.tzinfo is None:
        d = d.replace(tzinfo=ZONE)
    return d.astimezone(timezone.utc).replace(tzinfo=None)


def _text(v):
    if v is None or v is ABSENT:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    if isinstance(v, (int, float)):
        return str(v)
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def _is_int(v):
    return isinstance(v, int) and not isinstance(v, bool)


def _naive(ts):
    if ts is None:
        return None
    if getattr(ts, "tzinfo", None) is not None:
        return ts.astimezone(timezone.utc).replace(tzinfo=None)
    return ts


def run(messages, assemblies, products, snapshots=None):
    """messages: (seq, received_at, body); tables: lists of dicts. Returns (tasks, lines, report).

    Each applied task element is added to ``snapshots`` as
    ``(seq, received_at, order, task, [(lm_code, quantity, collected, title)])``.
    """
    by_key = {}
    rows = {}
    for a in assemblies:
        a = dict(a)
        for c in ("timestamp", "created_at", "updated_at"):
            a[c] = _naive(a[c])
        rows[a["id"]] = a
        by_key.setdefault((a["order_number"], a["task_id"]), []).append(a["id"])
    lines = {}
    line_key = {}
    for p in products:
        p = dict(p)
        lines[p["id"]] = p
        line_key.setdefault((p["assembly_id"], p["lm_code"], p["quantity"], p["collected_quantity"]), []).append(p["id"])
    next_a = max(rows, default=0)
    next_p = max(lines, default=0)
    touched_tasks, touched_lines = {}, {}
    snapshots = [] if snapshots is None else snapshots
    report = []
    for seq, received_at, body in sorted(messages, key=lambda m: m[0]):
        received_at = _naive(received_at)
        try:
            d = json.loads(body)
        except (ValueError, TypeError):
            continue
        if not isinstance(d, dict):
            continue
        when = _time(d.get("timestamp")) if isinstance(d.get("timestamp"), str) else None
        if when is None or not _is_int(d.get("assemblies_count")):
            continue
        elements = d.get("assemblies")
        if not isinstance(elements, list) or not all(isinstance(e, dict) for e in elements):
            continue
        info = d.get("system_info", ABSENT)
        if info is not ABSENT and not isinstance(info, dict):
            continue
        database = "assembly_tracker" if info is ABSENT else _text(info.get("database", "assembly_tracker"))
        counts = dict(ac=0, au=0, pc=0, pu=0)
        for e in elements:
            order = _text(e.get("order", "")) if "order" in e else ""
            task = _text(e.get("taskId", "")) if "taskId" in e else ""
            status = e.get("status_str", ABSENT)
            zone = e.get("assembly_zone", ABSENT)
            assembler = e.get("assembler", ABSENT)
            st, zt, at = _text(status), _text(zone), _text(assembler)
            bad = (not order or len(order) > 50 or not task or len(task) > 100
                   or (status is not ABSENT and (not st or len(st) > 50))
                   or (zone is not ABSENT and zt is not None and len(zt) > 50)
                   or (assembler is not ABSENT and at is not None and len(at) > 255))
            ids = by_key.get((order, task), [])
            if bad or len(ids) > 1:
                continue
            if ids:
                row = rows[ids[0]]
                if status is not ABSENT:
                    row["status_str"] = st
                if zone is not ABSENT:
                    row["assembly_zone"] = zt
                if assembler is not ABSENT:
                    row["assembler"] = at
                row["timestamp"] = when
                row["updated_at"] = received_at
                counts["au"] += 1
                touched_tasks.setdefault(row["id"], False)
            else:
                if database is None or database == "" or len(database) > 100:
                    continue
                next_a += 1
                row = dict(id=next_a, order_number=order, task_id=task,
                           status_str=st if status is not ABSENT else "PARTIALLY_PICKED",
                           assembly_zone=zt, assembler=at, timestamp=when, source_system=database,
                           black_list=False, created_at=received_at, updated_at=received_at)
                rows[next_a] = row
                by_key[(order, task)] = [next_a]
                counts["ac"] += 1
                touched_tasks[next_a] = True
            plist = e.get("products", [])
            if not isinstance(plist, list):
                plist = []
            held = []
            snapshots.append((seq, received_at, order, task, held))
            for item in plist:
                if not isinstance(item, dict):
                    break
                lm = _text(item.get("lmCode")) if "lmCode" in item else None
                dept, src, img = (item.get("departmentId", ABSENT), item.get("source", ABSENT), item.get("image", ABSENT))
                dt, stx, it = _text(dept), _text(src), _text(img)
                q = item.get("quantity", 0)
                c = item.get("collected_quantity", 0)
                if (not lm or len(lm) > 50 or (dt is not None and len(dt) > 10) or (stx is not None and len(stx) > 100)
                        or (it not in (None, "") and (len(it) > 500 or not URL.match(it)))
                        or not _is_int(q) or not -2 ** 31 <= q < 2 ** 31
                        or not _is_int(c) or not -2 ** 31 <= c < 2 ** 31 or c > q):
                    break
                key = (row["id"], lm, q, c)
                pids = line_key.get(key, [])
                if len(pids) > 1:
                    break
                title = item.get("title", ABSENT)
                held.append((lm, q, c, _text(title)))
                if pids:
                    p = lines[pids[0]]
                    for name, v in (("title", title), ("department_id", dept), ("image_url", img), ("source", src)):
                        if v is not ABSENT:
                            p[name] = _text(v)
                    p["updated_at"] = received_at
                    counts["pu"] += 1
                    touched_lines.setdefault(p["id"], False)
                else:
                    next_p += 1
                    p = dict(id=next_p, assembly_id=row["id"], lm_code=lm, quantity=q, collected_quantity=c,
                             title=_text(title), department_id=dt, image_url=it, source=stx, black_list=False,
                             created_at=received_at, updated_at=received_at)
                    lines[next_p] = p
                    line_key[key] = [next_p]
                    counts["pc"] += 1
                    touched_lines[next_p] = True
        report.append((seq, counts["ac"], counts["au"], len(elements), counts["pc"], counts["pu"], 0))

    def roll(aid):
        vis = [p for p in lines.values() if p["assembly_id"] == aid and not p["black_list"]]
        return len(vis), sum(max(0, p["quantity"] - p["collected_quantity"]) for p in vis)

    by_parent = {}
    for p in lines.values():
        by_parent.setdefault(p["assembly_id"], []).append(p)
    tasks = []
    for aid, inserted in touched_tasks.items():
        r = rows[aid]
        vis = [p for p in by_parent.get(aid, []) if not p["black_list"]]
        tasks.append((r["order_number"], r["task_id"], r["status_str"], r["assembly_zone"], r["assembler"],
                      r["timestamp"], r["source_system"], r["black_list"], r["created_at"], r["updated_at"],
                      len(vis), sum(max(0, p["quantity"] - p["collected_quantity"]) for p in vis), inserted))
    out_lines = []
    for pid, inserted in touched_lines.items():
        p = lines[pid]
        r = rows.get(p["assembly_id"])
        if r is None:
            continue
        m = max(0, p["quantity"] - p["collected_quantity"])
        out_lines.append((r["order_number"], r["task_id"], p["lm_code"], p["quantity"], p["collected_quantity"],
                          p["department_id"], p["title"], p["image_url"], p["source"], p["black_list"], m, m > 5,
                          inserted))
    return tasks, out_lines, report
