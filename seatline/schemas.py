"""Declared schemas of every table the jobs read.

Store tables keep wall-clock timestamps without a zone (``TIMESTAMP_NTZ``,
read as UTC); request and delivery logs carry instants (``TIMESTAMP``).
Readers always pass these schemas (as DDL text), so nothing is inferred from the data.
"""

from __future__ import annotations

FLIGHTS = (
    "id BIGINT, flight_number STRING, airline STRING, origin STRING, destination STRING, "
    "departure_time TIMESTAMP_NTZ, arrival_time TIMESTAMP_NTZ, departure_date DATE, "
    "total_seats INT, available_seats INT, price BIGINT, status STRING, "
    "created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ"
)

BOOKINGS = (
    "id BIGINT, flight_id STRING, passenger_name STRING, passenger_email STRING, seats INT, "
    "total_price BIGINT, status STRING, created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ"
)

SEAT_RESERVATIONS = (
    "id BIGINT, flight_id STRING, booking_id STRING, seat_count INT, status STRING, "
    "created_at TIMESTAMP_NTZ, expires_at TIMESTAMP_NTZ"
)

BOOKING_COMMANDS = (
    "seq BIGINT, ts TIMESTAMP, op STRING, booking_id BIGINT, flight_id STRING, "
    "passenger_name STRING, passenger_email STRING, seat_count INT"
)

BOOKING_POSTS = ("request_id BIGINT, received_at TIMESTAMP, body STRING")

SEARCHES = (
    "search_id BIGINT, ts TIMESTAMP, origin STRING, destination STRING, date DATE"
)

NOTIFICATIONS = (
    "notification_id BIGINT, correlation_id STRING, user_id BIGINT, kind STRING, "
    "campaign_id BIGINT, accepted_at TIMESTAMP, enqueued_at TIMESTAMP"
)

PREFERENCES = (
    "user_id BIGINT, preferred_channel STRING, disabled_channels ARRAY<STRING>, "
    "muted_kinds ARRAY<STRING>, updated_at TIMESTAMP"
)

DELIVERY_ATTEMPTS = (
    "notification_id BIGINT, channel STRING, attempt_num INT, provider STRING, "
    "sent_at TIMESTAMP, ts TIMESTAMP, result STRING, return_code INT, retryable BOOLEAN"
)

CALL_ATTEMPTS = (
    "call_id BIGINT, client_id BIGINT, attempt_num INT, ts TIMESTAMP, code STRING"
)

SUBJECT_REQUESTS = ("request_id BIGINT, user_id BIGINT, requested_at TIMESTAMP")

TABLES: dict[str, str] = {
    "flights": FLIGHTS,
    "bookings": BOOKINGS,
    "seat_reservations": SEAT_RESERVATIONS,
    "booking_commands": BOOKING_COMMANDS,
    "booking_posts": BOOKING_POSTS,
    "searches": SEARCHES,
    "notifications": NOTIFICATIONS,
    "preferences": PREFERENCES,
    "delivery_attempts": DELIVERY_ATTEMPTS,
    "call_attempts": CALL_ATTEMPTS,
    "subject_requests": SUBJECT_REQUESTS,
}

# Allowed values of the status and enum columns.
FLIGHT_STATUSES = ["SCHEDULED", "DEPARTED", "CANCELLED", "COMPLETED"]
BOOKING_STATUSES = ["CONFIRMED", "CANCELLED"]
HOLD_STATUSES = ["ACTIVE", "RELEASED", "EXPIRED"]
CHANNELS = ["push", "email", "sms"]
KINDS = ["TRANSACTIONAL", "SERVICE", "MARKETING"]
DELIVERY_RESULTS = ["SUCCESS", "FAIL", "TIMEOUT"]
TRANSPORT_FAILURES = ["UNAVAILABLE", "DEADLINE_EXCEEDED"]
