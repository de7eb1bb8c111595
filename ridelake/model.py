"""Entity, link and satellite specifications of the transit vault.

The loaders are driven by these specs, so every hub, link and satellite is
built by the same code.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Entity:
    """A source table captured as a change log."""

    name: str            # entity name: users, routes, ...
    table: str           # landed change table
    key: str             # business key column
    key_type: str        # Spark type of the key
    columns: tuple[str, ...]          # source columns after the key, as landed
    micros: tuple[str, ...] = ()      # epoch-microsecond columns -> timestamps
    renames: dict = field(default_factory=dict)  # landed name -> conformed name


ROUTES = Entity("routes", "route_changes", "route_id", "bigint",
                ("route_number", "vehicle_type", "base_fare"))
VEHICLES = Entity("vehicles", "vehicle_changes", "vehicle_id", "bigint",
                  ("route_id", "licence_plate", "capacity"),
                  renames={"licence_plate": "license_plate"})
USERS = Entity("users", "user_changes", "user_id", "bigint",
               ("name", "email", "created_at", "city"), micros=("created_at",))
RIDES = Entity("rides", "ride_changes", "ride_id", "string",
               ("user_id", "route_id", "vehicle_id", "start_time", "end_time", "fare_amount"),
               micros=("start_time", "end_time"))
PAYMENTS = Entity("payments", "payment_changes", "payment_id", "string",
                  ("ride_id", "user_id", "amount", "payment_method", "status", "created_at"),
                  micros=("created_at",))

CDC_ENTITIES = {e.name: e for e in (USERS, ROUTES, VEHICLES, RIDES, PAYMENTS)}

POSITIONS_TABLE = "vehicle_positions"
TOPIC_TABLE = "topic_messages"


@dataclass(frozen=True)
class SatelliteSpec:
    table: str           # vault table name
    entity: str          # hub entity
    key: str             # business key column in the satellite
    attrs: tuple[str, ...]


SATELLITES = {
    "s_users": SatelliteSpec("s_users", "users", "user_id", ("name", "email", "created_at", "city")),
    "s_routes": SatelliteSpec("s_routes", "routes", "route_id",
                              ("route_number", "vehicle_type", "base_fare")),
    "s_vehicles": SatelliteSpec("s_vehicles", "vehicles", "vehicle_id",
                                ("license_plate", "capacity")),
    "s_rides": SatelliteSpec("s_rides", "rides", "ride_id", ("start_time", "end_time", "fare_amount")),
    "s_payments": SatelliteSpec("s_payments", "payments", "payment_id",
                                ("amount", "payment_method", "status", "created_at")),
    "s_positions": SatelliteSpec("s_positions", "positions", "position_event_id",
                                 ("latitude", "longitude", "speed", "passengers_estimated")),
}


@dataclass(frozen=True)
class LinkSpec:
    table: str           # vault table name
    source: str          # entity whose changes drive the link
    driving_key: str     # key of the driving entity (column in the link)
    driving_hub: str     # hub of the driving key
    other_key: str       # column of the other end
    other_hub: str       # hub of the other end


LINKS = {
    "l_route_vehicle": LinkSpec("l_route_vehicle", "vehicles", "vehicle_id", "vehicles",
                                "route_id", "routes"),
    "l_user_payment": LinkSpec("l_user_payment", "payments", "payment_id", "payments",
                               "user_id", "users"),
    "l_ride_route": LinkSpec("l_ride_route", "rides", "ride_id", "rides", "route_id", "routes"),
    "l_ride_payment": LinkSpec("l_ride_payment", "payments", "payment_id", "payments",
                               "ride_id", "rides"),
    "l_ride_vehicle": LinkSpec("l_ride_vehicle", "rides", "ride_id", "rides",
                               "vehicle_id", "vehicles"),
    "l_ride_user": LinkSpec("l_ride_user", "rides", "ride_id", "rides", "user_id", "users"),
    "l_position_vehicle": LinkSpec("l_position_vehicle", "positions", "position_event_id",
                                   "positions", "vehicle_id", "vehicles"),
}

# Hub key column per entity, as stored in the hub.
HUB_KEYS = {
    "users": "user_id",
    "routes": "route_id",
    "vehicles": "vehicle_id",
    "rides": "ride_id",
    "payments": "payment_id",
    "positions": "position_event_id",
}

LOAD_SOURCE = "transit-cdc"
GPS_LOAD_SOURCE = "transit-gps"
