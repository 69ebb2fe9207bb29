"""A plain serial loop over requests, written straight from the rules, used to check the
distributed fold. Reads the parquet tables with pandas; meant for small tables only."""

from __future__ import annotations

import datetime as dt
import os
import re

import pandas as pd

INT64_MIN, INT64_MAX = -(2**63), 2**63 - 1
_INT = re.compile(r"[+-]?[0-9]+")
_EMAIL = re.compile(r".@.", re.S)


def parse_id(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not _INT.fullmatch(t) or not t.isascii():
        return None
    v = int(t)
    return v if INT64_MIN <= v <= INT64_MAX else None


def _none(v):
    if v is None:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def load(location):
    def read(name):
        df = pd.read_parquet(os.path.join(location, f"{name}.parquet"))
        return [{k: _none(v) for k, v in r.items()} for r in df.to_dict("records")]

    return read("flights"), read("seat_reservations"), read("bookings"), read("booking_commands")


class State:
    def __init__(self, flights, holds, bookings):
        self.flights = {f["id"]: f for f in flights}
        self.free = {f["id"]: int(f["available_seats"]) for f in flights}
        self.holds = [dict(h) for h in holds]
        self.by_booking = {}
        for h in self.holds:
            self.by_booking.setdefault(h["booking_id"], []).append(h)
        self.bookings = {b["id"]: dict(b) for b in bookings}
        self.next_hold = max([h["id"] for h in self.holds], default=0)

    def active(self, b):
        return [h for h in self.by_booking.get(str(b), []) if h["status"] == "ACTIVE"]

    def add_hold(self, cmd, seats):
        self.next_hold += 1
        h = {"id": self.next_hold, "flight_id": cmd["flight_id"], "booking_id": str(cmd["booking_id"]),
             "seat_count": seats, "status": "ACTIVE", "created_at": cmd["ts"],
             "expires_at": cmd["ts"] + dt.timedelta(hours=1)}
        self.holds.append(h)
        self.by_booking.setdefault(h["booking_id"], []).append(h)

    def create(self, cmd):
        fid, name, email, seats = cmd["flight_id"], cmd["passenger_name"], cmd["passenger_email"], cmd["seat_count"]
        if fid is None or name is None or email is None or seats is None or not _EMAIL.search(email):
            return "MALFORMED", None, None
        fk = parse_id(fid)
        if fk is None:
            return "INVALID_FLIGHT_ID", None, None
        if fk not in self.flights:
            return "FLIGHT_NOT_FOUND", None, None
        f = self.flights[fk]
        total = f["price"] * seats
        if f["status"] != "SCHEDULED":
            return "NOT_SCHEDULED", None, self.free[fk]
        if seats <= 0 or len(name) > 100 or len(email) > 100 or not INT64_MIN <= total <= INT64_MAX:
            return "INVALID_ROW", None, self.free[fk]
        if self.active(cmd["booking_id"]):
            return "ALREADY_EXISTS", None, self.free[fk]
        if self.free[fk] < seats:
            return "SOLD_OUT", None, self.free[fk]
        self.free[fk] -= seats
        self.add_hold(cmd, seats)
        ts = cmd["ts"].replace(tzinfo=None)
        self.bookings[cmd["booking_id"]] = {
            "id": cmd["booking_id"], "flight_id": fid, "passenger_name": name, "passenger_email": email,
            "seats": seats, "total_price": total, "status": "CONFIRMED", "created_at": ts, "updated_at": ts,
        }
        return "CONFIRMED", total, self.free[fk]

    def reserve(self, cmd):
        if self.active(cmd["booking_id"]):
            return "ALREADY_EXISTS", None
        fk = parse_id(cmd["flight_id"] if cmd["flight_id"] is not None else "")
        if fk is None:
            return "INVALID_FLIGHT_ID", None
        if fk not in self.flights:
            return "FLIGHT_NOT_FOUND", None
        s = cmd["seat_count"]
        need = 0 if s is None else (2**32 + s if s < 0 else s)
        if self.free[fk] < need:
            return "SOLD_OUT", self.free[fk]
        if s is None or s == 0:
            return "INVALID_ROW", self.free[fk]
        self.free[fk] -= need
        self.add_hold(cmd, s)
        return "RESERVED", self.free[fk]

    def release(self, b, need_booking, ok_name):
        if need_booking:
            if b not in self.bookings:
                return "BOOKING_NOT_FOUND", 0, None
            self.bookings[b]["status"] = "CANCELLED"
        act = self.active(b)
        if not act:
            return "NO_ACTIVE_RESERVATION", 0, None
        first = min(act, key=lambda h: h["id"])
        for h in self.by_booking.get(str(b), []):
            h["status"] = "RELEASED"
        fk = parse_id(first["flight_id"])
        left = None
        if fk in self.flights:
            self.free[fk] += first["seat_count"]
            left = self.free[fk]
        return ok_name, first["seat_count"], left


def run(location, mode):
    """mode: replay, create, cancel, reserve or release. Returns (rows by seq, state)."""
    flights, holds, bookings, commands = load(location)
    st = State(flights, holds, bookings)
    seen = set()
    cmds = []
    for c in sorted(commands, key=lambda r: r["seq"]):
        if c["seq"] in seen:
            continue
        seen.add(c["seq"])
        cmds.append(c)
    out = {}
    for c in cmds:
        op = c["op"]
        if mode in ("create", "reserve") and op != "CREATE":
            continue
        if mode in ("cancel", "release") and op != "CANCEL":
            continue
        if mode == "reserve":
            o, left = st.reserve(c)
            out[c["seq"]] = {"outcome": o, "seats_left": left}
        elif mode == "release":
            o, ret, _ = st.release(c["booking_id"], False, "RELEASED")
            out[c["seq"]] = {"outcome": o, "seats_returned": ret}
        elif op == "CREATE":
            o, total, left = st.create(c)
            out[c["seq"]] = {"outcome": o, "total_price": total, "seats_left": left, "seats_returned": 0}
        elif op == "CANCEL":
            o, ret, left = st.release(c["booking_id"], True, "CANCELLED")
            out[c["seq"]] = {"outcome": o, "total_price": None, "seats_left": left, "seats_returned": ret}
    return out, st
