"""Plain-Python models of the store's per-request rules, used as test oracles."""

from __future__ import annotations

import json
import re
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

METHODS = {"cash", "gcash", "maya", "card", "utang"}


def table(location, name):
    return pq.read_table(f"{location}/{name}.parquet").to_pylist()


def read_int(v) -> int:
    kept = re.sub(r"[^0-9+\-]", "", "" if v is None else str(v))
    m = re.match(r"[+-]?[0-9]+", kept)
    return int(m.group(0)) if m else 0


def read_money(v) -> Decimal:
    kept = re.sub(r"[^0-9+\-.]", "", "" if v is None else str(v))
    m = re.match(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", kept)
    if not m:
        return Decimal("0.00")
    return Decimal(m.group(0).rstrip(".") or "0").quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def clean_text(v):
    if v is None:
        return None
    return re.sub(r"^[\s\x00]+|[\s\x00]+$", "", re.sub(r"<[^>]*>", "", v))


def requests(posts, page, actions):
    seen, out = set(), []
    for r in sorted(posts, key=lambda r: r["seq"]):
        if r["page"] == page and r["action"] in actions and r["seq"] not in seen:
            seen.add(r["seq"])
            out.append(r)
    return out


def cart_lines(items):
    """(rejected, [(line_no, product_id, quantity, discount)])."""
    if items is None or not items.lstrip().startswith("["):
        return True, []
    try:
        arr = json.loads(items)
    except ValueError:
        return True, []
    if not isinstance(arr, list) or not arr:
        return True, []
    lines = []
    for i, e in enumerate(arr, 1):
        e = e or {}
        pid = read_int(None if e.get("product_id") is None else json.dumps(e["product_id"]).strip('"'))
        q = e.get("quantity")
        qty = 1 if q is None else read_int(json.dumps(q).strip('"') if not isinstance(q, str) else q)
        d = e.get("discount_pct")
        disc = Decimal("0.00") if d is None else read_money(d if isinstance(d, str) else json.dumps(d))
        if pid > 0 and qty > 0:
            lines.append((i, pid, qty, disc))
    return False, lines


def line_total(price: Decimal, qty: int, disc: Decimal) -> Decimal:
    return (price * qty * (100 - disc) / 100).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def checkout_model(location):
    """validate_sales and admit_sales decided one request at a time."""
    posts = table(location, "form_posts")
    products = {p["id"]: p for p in table(location, "products")}
    customers = {c["id"]: c for c in table(location, "customers")}
    checks, admitted = {}, {}
    stock = {k: p["stock_qty"] for k, p in products.items()}
    bal = {k: c["balance"] for k, c in customers.items()}
    for r in requests(posts, "transactions", {"create"}):
        post = r["post"]
        rejected, lines = cart_lines(post["items"])
        method = clean_text(post["payment_method"])
        method = "cash" if method is None else method
        cid = read_int(post["customer_id"])
        sub = Decimal("0.00")
        for _, pid, qty, disc in lines:
            p = products.get(pid)
            if p and p["is_active"]:
                sub += line_total(p["sell_price"], qty, disc)
        grand = max(Decimal("0.00"), sub - read_money(post["discount_amount"]))
        tendered = read_money(post["amount_tendered"])
        reason, failed = None, None
        cust = customers.get(cid)
        if method not in METHODS:
            reason = "bad_method"
        elif rejected:
            reason = "empty_cart"
        elif method == "utang" and cid <= 0:
            reason = "no_customer"
        elif method == "utang" and not (cust and cust["is_active"]):
            reason = "bad_customer"
        else:
            for ln, pid, qty, _ in lines:
                p = products.get(pid)
                if not (p and p["is_active"]):
                    reason, failed = "bad_product", ln
                    break
                if p["stock_qty"] < qty:
                    reason, failed = "short_stock", ln
                    break
            if reason is None and method == "cash" and tendered < grand:
                reason = "short_tender"
            elif reason is None and method == "utang" and cust["balance"] + grand > cust["credit_limit"]:
                reason = "over_limit"
        checks[r["seq"]] = (reason is None, reason, failed)
        if reason is None:
            need = {}
            for _, pid, qty, _ in lines:
                need[pid] = need.get(pid, 0) + qty
            if any(stock[p] < q for p, q in need.items()):
                admitted[r["seq"]] = (False, "out_of_stock")
            elif method == "utang" and bal[cid] + grand > customers[cid]["credit_limit"]:
                admitted[r["seq"]] = (False, "over_limit")
            else:
                admitted[r["seq"]] = (True, None)
                for p, q in need.items():
                    stock[p] -= q
                if method == "utang":
                    bal[cid] += grand
    return checks, admitted


def credit_model(location):
    posts = table(location, "form_posts")
    customers = {c["id"]: c for c in table(location, "customers")}
    bal = {k: c["balance"] for k, c in customers.items()}
    out = {}
    for r in requests(posts, "customers", {"pay", "add-charge"}):
        cid, amt, kind = read_int(r["post"]["customer_id"]), read_money(r["post"]["amount"]), r["action"]
        if amt <= 0:
            out[r["seq"]] = (False, "bad_amount", Decimal("0.00"), None)
        elif cid not in customers:
            out[r["seq"]] = (False, "unknown_customer", Decimal("0.00"), None)
        elif kind == "pay":
            if bal[cid] <= 0:
                out[r["seq"]] = (False, "no_debt", Decimal("0.00"), None)
            else:
                a = min(amt, bal[cid])
                bal[cid] -= a
                out[r["seq"]] = (True, None, a, bal[cid])
        elif bal[cid] + amt > customers[cid]["credit_limit"]:
            out[r["seq"]] = (False, "over_limit", Decimal("0.00"), None)
        else:
            bal[cid] += amt
            out[r["seq"]] = (True, None, amt, bal[cid])
    return out


def fund_model(location):
    posts = table(location, "form_posts")
    fund = sorted(table(location, "cash_fund"), key=lambda r: r["id"])
    b = fund[-1]["balance"] if fund else Decimal("0.00")
    out = {}
    for r in requests(posts, "cashfund", {"save"}):
        t = clean_text(r["post"]["type"])
        t = "add" if t is None else t
        a = read_money(r["post"]["amount"])
        if t not in ("open", "add", "remove", "close"):
            out[r["seq"]] = (False, "bad_type", None)
        elif a < 0:
            out[r["seq"]] = (False, "bad_amount", None)
        else:
            b = b + a if t in ("open", "add") else max(Decimal("0.00"), b - a)
            out[r["seq"]] = (True, None, b)
    return out


def restock_model(location):
    posts = table(location, "form_posts")
    stock = {p["id"]: p["stock_qty"] for p in table(location, "products")}
    out = {}
    for r in requests(posts, "products", {"restock"}):
        pid, q = read_int(r["post"]["product_id"]), read_int(r["post"]["qty"])
        if q <= 0:
            out[r["seq"]] = (False, "bad_qty", None, None)
        elif pid not in stock:
            out[r["seq"]] = (False, "bad_product", None, None)
        else:
            out[r["seq"]] = (True, None, stock[pid], stock[pid] + q)
            stock[pid] += q
    return out


def cart_model(location):
    """Kept lines, merged lines, priced lines and order totals per the store's checkout rules."""
    posts = table(location, "form_posts")
    products = {p["id"]: p for p in table(location, "products")}
    kept, merged, priced, orders = {}, {}, {}, {}
    for r in requests(posts, "transactions", {"create"}):
        seq = r["seq"]
        _, lines = cart_lines(r["post"]["items"])
        sums = {}
        ok, sub = True, Decimal("0.00")
        for ln, pid, qty, disc in lines:
            kept[(seq, ln)] = (pid, qty, disc)
            sums[pid] = sums.get(pid, 0) + qty
            p = products.get(pid)
            if p and p["is_active"]:
                lt = line_total(p["sell_price"], qty, disc)
                priced[(seq, ln)] = (p["name"], p["sell_price"], p["buy_price"], lt, True)
                sub += lt
            else:
                priced[(seq, ln)] = (None, None, None, None, False)
                ok = False
        for pid, req in sums.items():
            if pid in products:
                q = min(req, products[pid]["stock_qty"])
                if q >= 1:
                    merged[(seq, pid)] = (req, q)
        if ok:
            disc = read_money(r["post"]["discount_amount"])
            tend = read_money(r["post"]["amount_tendered"])
            grand = max(Decimal("0.00"), sub - disc)
            orders[seq] = (sub, disc, grand, Decimal("0.00"), tend, max(Decimal("0.00"), tend - grand))
    return kept, merged, priced, orders


def reference_model(location):
    posts = table(location, "form_posts")
    used = {}
    for t in table(location, "transactions"):
        m = re.match(r"^TXN-([0-9]{8})-([0-9]+)$", t["reference_no"] or "")
        if m:
            used[m.group(1)] = max(used.get(m.group(1), 0), int(m.group(2)))
    out, count = {}, {}
    for r in requests(posts, "transactions", {"create"}):
        d = r["event_ts"].strftime("%Y%m%d")
        count[d] = count.get(d, 0) + 1
        out[r["seq"]] = f"TXN-{d}-{used.get(d, 0) + count[d]:05d}"
    return out


def void_model(location):
    posts = table(location, "form_posts")
    heads = {t["id"]: dict(t) for t in table(location, "transactions")}
    units = {}
    for i in table(location, "transaction_items"):
        units[i["transaction_id"]] = units.get(i["transaction_id"], 0) + i["quantity"]
    out = {}
    for r in requests(posts, "transactions", {"void"}):
        tid = read_int(r["post"]["transaction_id"])
        h = heads.get(tid)
        if h is None:
            out[r["seq"]] = (tid, False, "not_found", 0, Decimal("0.00"))
        elif h["status"] == "pending":
            out[r["seq"]] = (tid, False, "pending", 0, Decimal("0.00"))
        elif h["status"] == "void":
            out[r["seq"]] = (tid, False, "already_void", 0, Decimal("0.00"))
        else:
            h["status"] = "void"
            credit = h["grand_total"] if h["payment_method"] == "utang" and h["customer_id"] is not None else Decimal("0.00")
            out[r["seq"]] = (tid, True, None, units.get(tid, 0), credit)
    return out


def throttle_model(location, max_attempts=5, seconds=300):
    import datetime as dt

    posts = table(location, "form_posts")
    per = {}
    for r in requests(posts, "login", {"login"}):
        per.setdefault((r["session_id"], r["ip_address"]), []).append(r)
    out = {}
    for key, rows in per.items():
        start, n = None, 0
        for r in sorted(rows, key=lambda r: (r["event_ts"], r["seq"])):
            if start is None or r["event_ts"] > start + dt.timedelta(seconds=seconds):
                start, n = r["event_ts"], 0
            n += 1
            out[r["seq"]] = (start, n, n > max_attempts)
    return out


def read_date(v):
    import datetime as dt

    s = clean_text(v)
    if s is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", s):
        return None
    try:
        return dt.date.fromisoformat(s)
    except ValueError:
        return None


def _txt(post, key):
    return clean_text(post[key]) if post[key] is not None else ""


def cleanse_model(location):
    out = {}
    for r in requests(table(location, "form_posts"), "products", {"save"}):
        p = r["post"]
        out[r["seq"]] = (
            read_int(p["id"]), _txt(p, "name"), _txt(p, "barcode"), _txt(p, "description"), read_int(p["category_id"]),
            read_money(p["buy_price"]), read_money(p["sell_price"]), read_int(p["stock_qty"]),
            5 if p["low_stock"] is None else read_int(p["low_stock"]), read_date(p["expiry_date"]),
            "pc" if p["unit"] is None else clean_text(p["unit"]),
        )
    return out


def deactivate_model(location):
    posts = table(location, "form_posts")
    ids = {page: {r["id"] for r in table(location, page)} for page in ("products", "customers", "users")}
    seen, out = set(), {}
    for r in sorted(posts, key=lambda r: r["seq"]):
        if r["action"] != "delete" or r["page"] not in ids or r["seq"] in seen:
            continue
        seen.add(r["seq"])
        t = read_int(r["post"]["id"])
        if r["page"] == "users" and t == r["user_id"]:
            out[r["seq"]] = (r["page"], t, False, "self")
        elif t not in ids[r["page"]]:
            out[r["seq"]] = (r["page"], t, False, "not_found")
        else:
            out[r["seq"]] = (r["page"], t, True, None)
    return out


def customer_upsert_model(location):
    ids = {r["id"] for r in table(location, "customers")}
    out = {}
    for r in requests(table(location, "form_posts"), "customers", {"save"}):
        p = r["post"]
        i = read_int(p["id"])
        name = clean_text(p["name"]) or ""
        limit = Decimal("500.00") if p["credit_limit"] is None else read_money(p["credit_limit"])
        cid = i if i > 0 else None
        if name == "":
            out[r["seq"]] = (cid, None, False, "no_name", limit)
        else:
            action = "insert" if i <= 0 else ("update" if i in ids else "none")
            out[r["seq"]] = (cid, action, True, None, limit)
    return out


def expense_upsert_model(location):
    ids = {r["id"] for r in table(location, "expenses")}
    out = {}
    for r in requests(table(location, "form_posts"), "expenses", {"save"}):
        p = r["post"]
        i = read_int(p["id"])
        amt = read_money(p["amount"])
        day = read_date(p["expense_date"]) or r["event_ts"].date()
        ok = (clean_text(p["description"]) or "") != "" and amt > 0
        action = None if not ok else ("insert" if i <= 0 else ("update" if i in ids else "none"))
        out[r["seq"]] = (i if i > 0 else None, action, ok, amt, day)
    return out


def expense_delete_model(location):
    gone = {read_int(r["post"]["id"]) for r in requests(table(location, "form_posts"), "expenses", {"delete"})}
    return {r["id"] for r in table(location, "expenses") if r["id"] not in gone}


def last_login_model(location):
    users = table(location, "users")
    by_name = {u["username"].lower(): u for u in users}
    latest = {}
    for r in requests(table(location, "form_posts"), "login", {"login"}):
        u = by_name.get((clean_text(r["post"]["username"]) or "").lower())
        if r["auth_ok"] and u and u["is_active"]:
            latest[u["id"]] = max(latest.get(u["id"], r["event_ts"]), r["event_ts"])
    out = {}
    for u in users:
        vals = [v for v in (u["last_login"], latest.get(u["id"])) if v is not None]
        out[u["id"]] = max(vals) if vals else None
    return out


def product_upsert_model(location):
    """Sequential: a barcode is held by the product that has it after all earlier requests."""
    products = {p["id"]: dict(p) for p in table(location, "products")}
    cats = {c["id"] for c in table(location, "categories")}
    next_id = max(products) if products else 0
    out = {}
    for r in requests(table(location, "form_posts"), "products", {"save"}):
        p = r["post"]
        i = read_int(p["id"])
        name = _txt(p, "name")
        barcode = _txt(p, "barcode") or None
        pid = i if i > 0 else None
        reason = None
        if name == "":
            reason = "no_name"
        elif read_int(p["category_id"]) not in cats:
            reason = "no_category"
        elif read_money(p["sell_price"]) <= 0:
            reason = "bad_price"
        elif barcode is not None and any(q["barcode"] == barcode and k != i for k, q in products.items()):
            reason = "duplicate_barcode"
        if reason:
            out[r["seq"]] = (pid, None, False, reason)
            continue
        if i <= 0:
            next_id += 1
            products[next_id] = {"barcode": barcode}
            out[r["seq"]] = (None, "insert", True, None)
        elif i in products:
            products[i]["barcode"] = barcode
            out[r["seq"]] = (i, "update", True, None)
        else:
            out[r["seq"]] = (i, "none", True, None)
    return out


def user_upsert_model(location):
    users = {u["id"]: dict(u) for u in table(location, "users")}
    base = max(users)
    out = {}
    pattern = r"[^\s@]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
    for r in requests(table(location, "form_posts"), "users", {"save"}):
        p = r["post"]
        i = read_int(p["id"])
        un, em = _txt(p, "username"), _txt(p, "email")
        role = clean_text(p["role"]) if p["role"] is not None else "cashier"
        uid = i if i > 0 else None
        own = i if i > 0 else None
        reason = None
        if un == "" or em == "":
            reason = "missing_field"
        elif not re.fullmatch(pattern, em):
            reason = "bad_email"
        elif role not in ("admin", "cashier"):
            reason = "bad_role"
        elif any(k != own and (u["username"].lower() == un.lower() or u["email"].lower() == em.lower())
                 for k, u in users.items()):
            reason = "duplicate"
        if reason:
            out[r["seq"]] = (uid, None, False, reason)
            continue
        if i <= 0:
            base += 1
            users[base] = {"username": un, "email": em}
            out[r["seq"]] = (None, "insert", True, None)
        elif i in users:
            users[i].update(username=un, email=em)
            out[r["seq"]] = (i, "update", True, None)
        else:
            out[r["seq"]] = (i, "none", True, None)
    return out


def post_log_model(location):
    """Every post about sales, products and customers applied one by one to one shared state."""
    posts = table(location, "form_posts")
    products = {p["id"]: dict(p) for p in table(location, "products")}
    customers = {c["id"]: dict(c) for c in table(location, "customers")}
    sales = {t["id"]: dict(t, lines=[]) for t in table(location, "transactions")}
    for i in table(location, "transaction_items"):
        if i["transaction_id"] in sales:
            sales[i["transaction_id"]]["lines"].append((i["product_id"], i["quantity"]))
    cats = {c["id"] for c in table(location, "categories")}
    zero = Decimal("0.00")

    def create(r, post):
        rejected, lines = cart_lines(post["items"])
        method = "cash" if post["payment_method"] is None else clean_text(post["payment_method"])
        cid = read_int(post["customer_id"])
        who = customers.get(cid)
        if method not in METHODS:
            return "bad_method"
        if rejected:
            return "empty_cart"
        if method == "utang" and cid <= 0:
            return "no_customer"
        if method == "utang" and not (who and who["is_active"]):
            return "bad_customer"
        total, need = zero, {}
        for _, pid, qty, disc in lines:
            p = products.get(pid)
            if not (p and p["is_active"]):
                return "bad_product"
            if p["stock_qty"] < qty:
                return "short_stock"
            total += line_total(p["sell_price"], qty, disc)
            need[pid] = need.get(pid, 0) + qty
        total = max(zero, total - read_money(post["discount_amount"]))
        if method == "cash" and read_money(post["amount_tendered"]) < total:
            return "short_tender"
        if method == "utang" and who["balance"] + total > who["credit_limit"]:
            return "over_limit"
        if any(products[p]["stock_qty"] < q for p, q in need.items()):
            return "out_of_stock"
        for p, q in need.items():
            products[p]["stock_qty"] -= q
        owed = total if method == "utang" else zero
        if owed:
            who["balance"] += owed
        sales[max(sales, default=0) + 1] = {"status": "completed", "grand_total": total, "payment_method": method, "customer_id": cid if cid > 0 else None, "lines": list(need.items())}
        return -sum(need.values()), owed

    def void(r, post):
        h = sales.get(read_int(post["transaction_id"]))
        if h is None:
            return "not_found"
        if h["status"] != "completed":
            return "pending" if h["status"] == "pending" else "already_void"
        h["status"] = "void"
        for p, q in h["lines"]:
            if p in products:
                products[p]["stock_qty"] += q
        owed = h["grand_total"] if h["payment_method"] == "utang" and h["customer_id"] is not None else zero
        if h["customer_id"] in customers:
            customers[h["customer_id"]]["balance"] -= owed
        return sum(q for _, q in h["lines"]), -owed

    def restock(r, post):
        p, q = products.get(read_int(post["product_id"])), read_int(post["qty"])
        if q <= 0:
            return "bad_qty"
        if p is None:
            return "bad_product"
        p["stock_qty"] += q
        return q, zero

    def credit(r, post):
        who, amount = customers.get(read_int(post["customer_id"])), read_money(post["amount"])
        if amount <= 0:
            return "bad_amount"
        if who is None:
            return "unknown_customer"
        if r["action"] == "pay":
            if who["balance"] <= 0:
                return "no_debt"
            amount = -min(amount, who["balance"])
        elif who["balance"] + amount > who["credit_limit"]:
            return "over_limit"
        who["balance"] += amount
        return 0, amount

    def save_product(r, post):
        i, barcode = read_int(post["id"]), _txt(post, "barcode") or None
        if _txt(post, "name") == "":
            return "no_name"
        if read_int(post["category_id"]) not in cats:
            return "no_category"
        if read_money(post["sell_price"]) <= 0:
            return "bad_price"
        if barcode is not None and any(q["barcode"] == barcode and k != i for k, q in products.items()):
            return "duplicate_barcode"
        new = {"barcode": barcode, "sell_price": read_money(post["sell_price"]), "name": _txt(post, "name")}
        if i <= 0:
            products[max(products, default=0) + 1] = new | {"is_active": True, "stock_qty": read_int(post["stock_qty"])}
        elif i in products:
            products[i].update(new)
        return 0, zero

    def save_customer(r, post):
        i = read_int(post["id"])
        if _txt(post, "name") == "":
            return "no_name"
        limit = Decimal("500.00") if post["credit_limit"] is None else read_money(post["credit_limit"])
        if i <= 0:
            customers[max(customers, default=0) + 1] = {"credit_limit": limit, "balance": zero, "is_active": True}
        elif i in customers:
            customers[i]["credit_limit"] = limit
        return 0, zero

    def delete(r, post):
        row = {"products": products, "customers": customers}[r["page"]].get(read_int(post["id"]))
        if row is None:
            return "not_found"
        row["is_active"] = False
        return 0, zero

    steps = {
        ("transactions", "create"): create, ("transactions", "void"): void, ("products", "restock"): restock, ("customers", "pay"): credit, ("customers", "add-charge"): credit,
        ("products", "save"): save_product, ("customers", "save"): save_customer, ("products", "delete"): delete, ("customers", "delete"): delete,
    }
    out = {}
    for r in sorted(posts, key=lambda r: r["seq"]):
        step = steps.get((r["page"], r["action"]))
        if step and r["seq"] not in out:
            done = step(r, r["post"])
            out[r["seq"]] = (r["page"], r["action"], False, done, 0, zero) if isinstance(done, str) else (r["page"], r["action"], True, None, *done)
    return out, products, customers, sales
