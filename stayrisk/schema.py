"""Column names and constants shared by all jobs."""

SEED = 42

UNKNOWN = "Unknown"
OTHER = "Other"

STATUS_COLUMN = "booking_status"
CANCELED = "Canceled"
NOT_CANCELED = "Not_Canceled"

NO_DEPOSIT = "No Deposit"
DEPOSIT_POLICIES = (NO_DEPOSIT, "Refundable", "Non Refund")

# Maps source column names to canonical column names.
CANONICAL_NAMES = {
    "Booking_ID": "booking_ref",
    "arrival_date_year": "arrival_year",
    "arrival_date_month": "arrival_month_name",
    "arrival_date_week_number": "arrival_week_number",
    "arrival_date_day_of_month": "arrival_date",
    "stays_in_weekend_nights": "no_of_weekend_nights",
    "stays_in_week_nights": "no_of_week_nights",
    "adults": "no_of_adults",
    "children": "no_of_children",
    "meal": "type_of_meal_plan",
    "market_segment": "market_segment_type",
    "is_repeated_guest": "repeated_guest",
    "previous_cancellations": "no_of_previous_cancellations",
    "previous_bookings_not_canceled": "no_of_previous_bookings_not_canceled",
    "reserved_room_type": "room_type_reserved",
    "adr": "avg_price_per_room",
    "required_car_parking_spaces": "required_car_parking_space",
    "total_of_special_requests": "no_of_special_requests",
}

# Columns of the canonical booking table, excluding its key.
BOOKING_COLUMNS = (
    "booking_status",
    "hotel",
    "lead_time",
    "arrival_year",
    "arrival_month",
    "arrival_month_name",
    "arrival_week_number",
    "arrival_date",
    "no_of_weekend_nights",
    "no_of_week_nights",
    "no_of_adults",
    "no_of_children",
    "type_of_meal_plan",
    "country",
    "market_segment_type",
    "distribution_channel",
    "repeated_guest",
    "no_of_previous_cancellations",
    "no_of_previous_bookings_not_canceled",
    "room_type_reserved",
    "booking_changes",
    "deposit_type",
    "agent",
    "days_in_waiting_list",
    "customer_type",
    "avg_price_per_room",
    "required_car_parking_space",
    "no_of_special_requests",
)

# The 34 input features of a cancellation model, in the order the model expects.
MODEL_INPUTS = (
    "hotel",
    "no_of_adults",
    "no_of_children",
    "lead_time",
    "arrival_month_name",
    "no_of_weekend_nights",
    "no_of_week_nights",
    "type_of_meal_plan",
    "market_segment_type",
    "distribution_channel",
    "customer_type",
    "country",
    "agent",
    "deposit_type",
    "has_refundable_deposit",
    "has_non_refundable_deposit",
    "repeated_guest",
    "required_car_parking_space",
    "avg_price_per_room",
    "refundable_price_signal",
    "non_refundable_price_signal",
    "booking_changes",
    "days_in_waiting_list",
    "no_of_special_requests",
    "no_of_previous_bookings_not_canceled",
    "no_of_previous_cancellations",
    "historical_booking_count",
    "historical_cancellation_ratio",
    "historical_non_cancellation_ratio",
    "net_retention_score",
    "room_type_reserved",
    "is_family",
    "total_nights",
    "lead_time_bucket",
)

# The 14 input features of a guest segment model, in the order the model expects.
SEGMENT_INPUTS = (
    "lead_time",
    "avg_price_per_room",
    "total_guests",
    "total_nights",
    "booking_changes",
    "days_in_waiting_list",
    "repeated_guest",
    "has_refundable_deposit",
    "has_non_refundable_deposit",
    "no_of_previous_cancellations",
    "no_of_previous_bookings_not_canceled",
    "historical_cancellation_ratio",
    "required_car_parking_space",
    "no_of_special_requests",
)

TEXT_INPUTS = (
    "hotel",
    "arrival_month_name",
    "type_of_meal_plan",
    "market_segment_type",
    "distribution_channel",
    "customer_type",
    "country",
    "agent",
    "deposit_type",
    "room_type_reserved",
    "lead_time_bucket",
)
NUMERIC_INPUTS = tuple(name for name in MODEL_INPUTS if name not in TEXT_INPUTS)

# Continuous numeric features, as opposed to counts and flags.
FRACTIONAL_INPUTS = (
    "avg_price_per_room",
    "refundable_price_signal",
    "non_refundable_price_signal",
    "historical_cancellation_ratio",
    "historical_non_cancellation_ratio",
)

TEXT_COLUMNS = frozenset(
    (
        "booking_ref",
        "booking_status",
        "stay_duration_category",
        "season_category",
        *TEXT_INPUTS,
    )
)

# Front-desk form fields and their SQL types, in form order.
FORM_FIELDS = {
    "hotel": "string",
    "lead_time": "int",
    "arrival_month_name": "string",
    "no_of_weekend_nights": "int",
    "no_of_week_nights": "int",
    "no_of_adults": "int",
    "no_of_children": "int",
    "type_of_meal_plan": "string",
    "market_segment_type": "string",
    "distribution_channel": "string",
    "customer_type": "string",
    "country": "string",
    "agent": "string",
    "deposit_type": "string",
    "repeated_guest": "int",
    "required_car_parking_space": "int",
    "avg_price_per_room": "double",
    "booking_changes": "int",
    "days_in_waiting_list": "int",
    "no_of_special_requests": "int",
    "no_of_previous_cancellations": "int",
    "no_of_previous_bookings_not_canceled": "int",
    "room_type_reserved": "string",
}
