"""DuckDB SQL for the combined train and test tables, with NaN and empty strings normalised to null."""

_PASSENGER_COLUMNS = """
    pclass, nullif(name, '') AS name, nullif(sex, '') AS sex, if(isnan(age), NULL, age) AS age, sib_sp, parch,
    nullif(ticket, '') AS ticket, if(isnan(fare), NULL, fare) AS fare, nullif(cabin, '') AS cabin,
    nullif(embarked, '') AS embarked
"""
PASSENGERS_SQL = f"""
SELECT 'train' AS split, passenger_id, survived, {_PASSENGER_COLUMNS} FROM passenger_train
UNION ALL
SELECT 'test', passenger_id, NULL, {_PASSENGER_COLUMNS} FROM passenger_test
"""
TRAIN_PASSENGERS_SQL = (
    f"SELECT * EXCLUDE (split) FROM ({PASSENGERS_SQL}) WHERE split = 'train'"
)

_LISTING_COLUMNS = """
    row_id, item_identifier, if(isnan(item_weight), NULL, item_weight) AS item_weight,
    nullif(item_fat_content, '') AS item_fat_content,
    if(isnan(item_visibility), NULL, item_visibility) AS item_visibility,
    nullif(item_type, '') AS item_type, if(isnan(item_mrp), NULL, item_mrp) AS item_mrp, outlet_identifier,
    outlet_establishment_year, nullif(outlet_size, '') AS outlet_size,
    nullif(outlet_location_type, '') AS outlet_location_type, nullif(outlet_type, '') AS outlet_type
"""
LISTINGS_SQL = f"""
SELECT 'train' AS split, {_LISTING_COLUMNS}, item_outlet_sales FROM retail_train
UNION ALL
SELECT 'test', {_LISTING_COLUMNS}, NULL FROM retail_test
"""
