"""Message kinds as declarative specs.

A spec is the ordered list of output columns of one stored table with the
logical type of each.  Which wire key feeds which column is *not* part of the
spec: it comes from a key map (the ``key_renames`` table, one ordered list of
regex rewrites per message kind), because exchanges rename wire keys and the
map is configuration, not code.
"""

from __future__ import annotations

from dataclasses import dataclass

# Logical types.
TIME, PRICE, QUANTITY, VOLUME, PERCENT, ID, COUNT, TEXT, FLAG = (
    "time", "price", "quantity", "volume", "percent", "id", "count", "text", "flag")


@dataclass(frozen=True)
class MessageSpec:
    """One message kind: its stored columns, key map name and shape."""

    name: str
    key_map: str
    columns: tuple[tuple[str, str], ...]
    # Wire keys read at the top level; all others sit inside ``nested``.
    top_level: frozenset[str] | None = None
    nested: str | None = None
    # True when a message is an array of records (one row per element).
    array: bool = False
    # Compat-profile overrides of the default compat type per column.
    compat_types: tuple[tuple[str, str], ...] = ()

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]


#: The all-market ticker stream: an array of flat per-symbol records.
TICKERS = MessageSpec(
    name="tickers",
    key_map="tickers",
    array=True,
    columns=(
        ("Last_price", PRICE),
        ("Statistics_close_time", TIME),
        ("Event_time", TIME),
        ("First_trade_ID", ID),
        ("High_price", PRICE),
        ("Low_price", PRICE),
        ("Last_trade_ID", ID),
        ("Total_number_of_trades", COUNT),
        ("Open_price", PRICE),
        ("Statistics_open_time", TIME),
        ("Price_change_percent", PERCENT),
        ("Price_change", PRICE),
        ("Total_traded_quote_asset_volume", VOLUME),
        ("Last_quantity", QUANTITY),
        ("Symbol", TEXT),
        ("Total_traded_base_asset_volume", VOLUME),
        ("Weighted_average_price", PRICE),
    ),
    compat_types=(("First_trade_ID", "int"), ("Last_trade_ID", "int"),
                  ("Total_number_of_trades", "int")),
)

#: Aggregate trades: one flat record per message.
TRADES = MessageSpec(
    name="trades",
    key_map="aggtrade",
    columns=(
        ("Event_time", TIME),
        ("Aggregate_trade_ID", ID),
        ("Symbol", TEXT),
        ("Price", PRICE),
        ("Quantity", QUANTITY),
        ("First_trade_ID", ID),
        ("Last_trade_ID", ID),
        ("Trade_time", TIME),
    ),
)

#: Candlesticks: event time and symbol at the top, the candle body under ``k``.
CANDLES = MessageSpec(
    name="candles",
    key_map="candlestick",
    top_level=frozenset({"E", "s"}),
    nested="k",
    columns=(
        ("Event_time", TIME),
        ("Symbol", TEXT),
        ("Kline_start_time", TIME),
        ("Kline_close_time", TIME),
        ("Time_interval", TEXT),
        ("First_trade_ID", ID),
        ("Last_trade_ID", ID),
        ("Open_price", PRICE),
        ("Close_price", PRICE),
        ("High_price", PRICE),
        ("Low_price", PRICE),
        ("Base_asset_volume", VOLUME),
        ("Number_of_trades", COUNT),
        ("Is_this_kline_closed", FLAG),
        ("Quote_asset_volume", VOLUME),
        ("Taker_buy_base_asset_volume", VOLUME),
        ("Taker_buy_quote_asset_volume", VOLUME),
    ),
    compat_types=(("Number_of_trades", "float"),),
)

SPECS = {s.name: s for s in (TICKERS, TRADES, CANDLES)}

#: Topic each message kind is published to.
TOPICS = {"trades": "mkt.aggtrade", "candles": "mkt.kline", "tickers": "mkt.ticker.arr"}

#: Candle intervals and their length in minutes.
INTERVAL_MINUTES = {"1m": 1, "5m": 5, "15m": 15, "1h": 60, "4h": 240, "1d": 1440}

EXACT_TYPES = {
    TIME: "timestamp", PRICE: "decimal(18,8)", QUANTITY: "decimal(19,8)",
    VOLUME: "decimal(28,8)", PERCENT: "decimal(18,8)", ID: "bigint",
    COUNT: "bigint", TEXT: "string", FLAG: "boolean",
}
COMPAT_TYPES = {
    TIME: "string", PRICE: "float", QUANTITY: "float", VOLUME: "float",
    PERCENT: "float", ID: "bigint", COUNT: "bigint", TEXT: "string", FLAG: "boolean",
}


def output_type(spec: MessageSpec, column: str, profile: str) -> str:
    logical = dict(spec.columns)[column]
    if profile == "exact":
        return EXACT_TYPES[logical]
    return dict(spec.compat_types).get(column, COMPAT_TYPES[logical])


def ddl(spec: MessageSpec, profile: str = "exact") -> str:
    """Spark DDL schema of the stored table of ``spec``."""
    return ", ".join(f"{c} {output_type(spec, c, profile)}" for c in spec.column_names)
