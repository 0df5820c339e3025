"""Column descriptions for the published models, stored as comments in the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tripmill.schemas import PAYMENT_TYPES

_PAYMENT_TYPE_LEGEND = ", ".join(
    f"{code} {label.lower()}" for code, label in PAYMENT_TYPES.items()
)

COLUMN_DESCRIPTIONS = {
    "tripid": "MD5 of the vendor and the pickup time. Unique within a service.",
    "vendorid": "The company whose meter recorded the trip.",
    "service_type": "The kind of taxi: Green or Yellow.",
    "ratecodeid": (
        "The rate charged: 1 standard, 2 first airport rate, 3 second airport rate, "
        "4 out of town, 5 negotiated, 6 group ride."
    ),
    "pickup_locationid": "The id of the zone where the trip began.",
    "pickup_borough": "The borough where the trip began.",
    "pickup_zone": "The name of the zone where the trip began.",
    "dropoff_locationid": "The id of the zone where the trip ended.",
    "dropoff_borough": "The borough where the trip ended.",
    "dropoff_zone": "The name of the zone where the trip ended.",
    "pickup_datetime": "The wall-clock time at which the trip began.",
    "dropoff_datetime": "The wall-clock time at which the trip ended.",
    "store_and_fwd_flag": "'Y' if the vehicle sent the record later, 'N' if it sent it at once.",
    "passenger_count": "How many people rode, as typed in on board.",
    "trip_distance": "The metered length of the trip, in miles.",
    "trip_type": "1 if the taxi was hailed in the street, 2 if it was dispatched.",
    "fare_amount": "The metered charge for time and distance.",
    "extra": "Supplements to the fare, such as those for nights and rush hours.",
    "mta_tax": "The transit tax on the trip.",
    "tip_amount": "The tip, unless it was given in cash.",
    "tolls_amount": "The road and bridge tolls passed on to the rider.",
    "improvement_surcharge": "The flat levy for improving the taxi fleet.",
    "total_amount": "The amount billed, which is usually the sum of all charges.",
    "payment_type": f"How the trip was paid for: {_PAYMENT_TYPE_LEGEND}.",
    "payment_type_description": "The payment type in words; null for an undocumented code.",
    "congestion_surcharge": "The levy on trips in the congestion zone; null before it began.",
    "locationid": "The id by which trips refer to the zone.",
    "borough": "The borough of the zone. Trips in an Unknown one aren't in the fact table.",
    "zone": "The name of the zone, which several ids may share.",
    "service_zone": "Which taxis serve the zone, or that it is an airport.",
    "revenue_zone": "The name of the pickup zone that the revenue is counted for.",
    "revenue_month": "The first instant of the month in which the trips began.",
    "revenue_monthly_fare": "The month's sum of metered fares.",
    "revenue_monthly_extra": "The month's sum of supplements to the fare.",
    "revenue_monthly_mta_tax": "The month's sum of transit tax.",
    "revenue_monthly_tip_amount": "The month's sum of recorded tips.",
    "revenue_monthly_tolls_amount": "The month's sum of tolls.",
    "revenue_monthly_improvement_surcharge": "The month's sum of the fleet improvement levy.",
    "revenue_monthly_total_amount": "The month's sum of all amounts billed.",
    "revenue_monthly_congestion_surcharge": "The month's sum of the congestion levy.",
    "total_monthly_trips": "The number of trips in the month.",
    "avg_montly_passenger_count": "The mean number of riders, over the trips that state one.",
    "avg_montly_trip_distance": "The mean length in miles, over the trips that state one.",
}


def with_column_comments(df: DataFrame) -> DataFrame:
    """Attach each column's description as its ``comment`` metadata."""
    return df.select(
        *(
            col(c).alias(c, metadata={"comment": COLUMN_DESCRIPTIONS[c]})
            for c in df.columns
        )
    )
