"""The retail data model: column names, model features, file schemas and form fields."""

DATE = "sale_date"
UNITS = "units_sold"
STORE_KEY = ("store_id",)
ITEM_KEY = ("store_id", "product_id")

MEAN_INPUTS = ("price", "discount", "competitor_pricing", "demand_forecast")
PROMOTION = "holiday_promotion"
WEATHER = "weather_condition"
MEASURES = (UNITS, *MEAN_INPUTS, PROMOTION)

# The 14 features in model order, mapped to the data types required in a scoring request.
REQUEST_TYPES = {
    "price": "double",
    "discount": "bigint",
    "competitor_pricing": "double",
    "demand_forecast": "double",
    "holiday_promotion": "bigint",
    "dayofweek": "bigint",
    "dayofyear": "bigint",
    "weekofyear": "bigint",
    "month": "bigint",
    "year": "bigint",
    "lag_1": "bigint",
    "lag_7": "bigint",
    "lag_30": "bigint",
    "rolling_mean_7": "double",
}
FEATURES = tuple(REQUEST_TYPES)

# Calendar and sales history features, which need no reported or planned values for the target date.
HISTORY_FEATURES = tuple(name for name in FEATURES if name not in MEASURES)

# Web form field name for each feature.
FORM_NAMES = {
    "price": "Price",
    "discount": "Discount",
    "competitor_pricing": "Competitor Pricing",
    "demand_forecast": "Demand Forecast",
    "holiday_promotion": "Holiday/Promotion",
    **{name: name for name in HISTORY_FEATURES},
}

# Inclusive value ranges stated in the form's labels.
FORM_LIMITS = {
    "holiday_promotion": (0, 1),
    "dayofweek": (0, 6),
    "dayofyear": (1, 365),
    "weekofyear": (1, 52),
    "month": (1, 12),
}

# Column headers of the comparison file, also used as chart series names.
DATE_HEADER = "Date"
SERIES_HEADERS = {
    "actual_sales": "Actual Sales",
    "forest_forecast": "Random Forest Forecast",
    "sarima_forecast": "SARIMAX Forecast",
}

# Header line prefix and schema of an inventory CSV, with fields in file order.
INVENTORY_HEADER_PREFIX = "Date,"
INVENTORY_FIELDS = {
    "sale_date": "date",
    "store_id": "bigint",
    "product_id": "bigint",
    "units_sold": "bigint",
    "price": "double",
    "discount": "bigint",
    "competitor_pricing": "double",
    "demand_forecast": "double",
    "weather_condition": "string",
    "holiday_promotion": "bigint",
}

# Spreadsheet export headers for the columns required for forecasting.
EXPORT_HEADERS = {
    DATE: DATE_HEADER,
    UNITS: "Units Sold",
    **{name: FORM_NAMES[name] for name in (*MEAN_INPUTS, PROMOTION)},
    WEATHER: "Weather Condition",
}

# Schema of a passenger manifest, with fields in file order.
MANIFEST_FIELDS = {
    "passenger_id": "bigint",
    "survived": "bigint",
    "pclass": "bigint",
    "name": "string",
    "age": "double",
    "relatives": "bigint",
    "fare": "double",
    "ticket": "string",
    "cabin": "string",
    "port": "string",
}
