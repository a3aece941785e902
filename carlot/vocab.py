"""Vocabularies and thresholds of the Danish listing rules, as plain data.

Jobs take these as default arguments, so another market can pass its own.
"""

from __future__ import annotations

# Placeholder texts that mean "missing" in raw display values.
MISSING_TEXTS = ("", "nan", "none", "-")

# Fuel words, matched after lower-casing with spaces and hyphens removed.
FUEL_ELECTRIC_WORDS = ("el", "electricity", "electric")
FUEL_PETROL_WORDS = ("benzin", "petrol", "gasoline")
FUEL_DIESEL_WORDS = ("diesel",)
# Class used when no fuel rule matches.
FUEL_UNKNOWN = "Petrol"

# Gearbox words, matched after trimming and lower-casing.
TRANSMISSION_AUTOMATIC_WORDS = ("automatgear", "automatic", "automatisk", "auto", "automat", "a")
TRANSMISSION_MANUAL_WORDS = ("manuel", "manual", "manuell", "manuelt", "m")
# Class used for any other gearbox text.
TRANSMISSION_UNKNOWN = "Manual"

# Body-type lookup: lower-cased text -> standard class.
BODY_TYPES = {
    "suv": "SUV", "cuv": "SUV",
    "sedan": "Sedan",
    "stationcar": "Station Wagon", "station wagon": "Station Wagon", "st.car": "Station Wagon",
    "hatchback": "Hatchback", "halvkombi": "Hatchback", "mikro": "Hatchback",
    "coupé": "Coupe", "coupe": "Coupe",
    "cabriolet": "Cabriolet", "kabrio": "Cabriolet",
    "minibus": "Van", "van": "Van", "mpv": "Van", "kassevogn": "Van", "wagon": "Van",
    "pickup": "Pickup", "pick-up": "Pickup", "4x4": "Pickup",
}

# Drive-type lookup: lower-cased text -> standard class.
DRIVE_TYPES = {
    "forhjulstræk": "Front-Wheel Drive", "front-wheel drive": "Front-Wheel Drive", "fwd": "Front-Wheel Drive",
    "baghjulstræk": "Rear-Wheel Drive", "rear-wheel drive": "Rear-Wheel Drive", "rwd": "Rear-Wheel Drive",
    "firehjulstræk": "All-Wheel Drive", "all-wheel drive": "All-Wheel Drive",
    "awd": "All-Wheel Drive", "4wd": "All-Wheel Drive", "4x4": "All-Wheel Drive",
}

# Yes/no words of boolean attributes, matched after trimming and lower-casing.
TRUE_WORDS = ("ja", "yes", "true", "1")
FALSE_WORDS = ("nej", "no", "false", "0")

# Danish attribute names of detail pages -> English column keys.
ATTRIBUTE_NAMES = {
    "modelår": "model_year",
    "1. registrering": "first_registration",
    "1_registrering": "first_registration",
    "kilometertal": "mileage_km",
    "drivmiddel": "fuel_type",
    "rækkevidde": "range_km",
    "batterikapacitet": "battery_capacity_kwh",
    "energiforbrug": "energy_consumption",
    "hjemmeopladning ac": "home_charging_ac",
    "hjemmeopladning_ac": "home_charging_ac",
    "hurtig opladning dc": "fast_charging_dc",
    "hurtig_opladning_dc": "fast_charging_dc",
    "opladningstid dc 10-80%": "charging_time_dc_10_80_pct",
    "opladningstid_dc_1080": "charging_time_dc_10_80_pct",
    "periodisk afgift": "periodic_tax",
    "periodisk_afgift": "periodic_tax",
    "ydelse": "power_hp_nm",
    "acceleration": "acceleration_0_100",
    "tophastighed": "top_speed",
    "trækvægt": "towing_capacity",
    "farve": "color",
    "brændstofforbrug": "fuel_consumption",
    "co2-udledning": "co2_emission",
    "co2udledning": "co2_emission",
    "euronorm": "euro_norm",
    "gearkasse": "transmission_type",
    "gear": "number_of_gears",
    "geartype": "geartype",
    "antal gear": "number_of_gears",
    "produceret": "production_year",
    "nypris": "new_price",
    "kategori": "category",
    "type": "body_type",
    "bagagerumsstørrelse": "trunk_size",
    "vægt": "weight_kg",
    "bredde": "width_cm",
    "længde": "length_cm",
    "højde": "height_cm",
    "lasteevne": "load_capacity_kg",
    "max. trækvægt m/bremse": "max_towing_with_brake",
    "max_trækvægt_mbremse": "max_towing_with_brake",
    "trækhjul": "drive_type",
    "abs-bremser": "abs_brakes",
    "absbremser": "abs_brakes",
    "esp": "esp",
    "airbags": "airbags",
    "døre": "doors",
    "cylindre": "cylinders",
    "tankstørrelse": "tank_capacity_l",
    "tankkapacitet": "tank_capacity_l",
    "motorstørrelse": "engine_size",
}

# Columns written first, in this order, when raw listings are exported to CSV.
CSV_PRIORITY_COLUMNS = (
    "external_id", "url", "brand", "model", "variant", "title", "price",
    "description", "equipment",
    "details_model_year", "details_first_registration", "details_mileage_km",
    "details_fuel_type", "details_range_km", "details_battery_capacity_kwh",
    "details_energy_consumption", "details_home_charging_ac", "details_fast_charging_dc",
    "details_charging_time_dc_10_80_pct", "details_periodic_tax", "details_power_hp_nm",
    "details_acceleration_0_100", "details_top_speed", "details_towing_capacity",
    "details_color", "details_fuel_consumption", "details_co2_emission",
    "details_euro_norm", "details_transmission_type", "details_number_of_gears",
    "model_new_price", "model_category", "model_body_type", "model_trunk_size",
    "model_weight_kg", "model_width_cm", "model_length_cm", "model_height_cm",
    "model_load_capacity_kg", "model_max_towing_with_brake", "model_drive_type",
    "model_abs_brakes", "model_esp", "model_airbags", "model_doors",
    "seller_name", "seller_type", "seller_city", "seller_zipcode",
    "listing_date", "last_updated", "registration_date",
    "image_url", "image_filename",
)

# Premium brands of the default feature profile.
PREMIUM_BRANDS = (
    "BMW", "Mercedes-Benz", "Audi", "Tesla", "Porsche", "Volvo", "Polestar", "Lexus",
    "Land Rover", "Jaguar", "Maserati", "Bentley", "Rolls-Royce", "Ferrari", "Lamborghini",
    "Aston Martin", "McLaren", "Alfa Romeo", "MINI", "DS",
)
# Premium brands of the older v2 feature profile.
PREMIUM_BRANDS_V2 = (
    "BMW", "Mercedes-Benz", "Audi", "Tesla", "Porsche", "Volvo", "Polestar", "Lexus",
    "Land Rover", "Jaguar",
)
# Economy brands of the default feature profile.
ECONOMY_BRANDS = (
    "Dacia", "Suzuki", "Fiat", "Seat", "Skoda", "Kia", "Hyundai", "Toyota", "Honda",
    "Mazda", "Nissan", "Mitsubishi",
)
# Colours counted as popular (Danish and English names).
POPULAR_COLORS = (
    "Sort", "Hvid", "Grå", "Sølv", "Blå", "Rød", "Black", "White", "Grey", "Silver", "Blue", "Red",
)

# Values used for missing categories before flags and encodings.
CATEGORY_DEFAULTS = {
    "fuel_type": "Petrol",
    "transmission": "Manual",
    "body_type": "Sedan",
    "drive_type": "Front-Wheel Drive",
    "color": "Unknown",
}

# Actual-price bands of the segment error report: name, lower bound, upper bound.
PRICE_BANDS = (
    ("under_100k", 0.0, 100000.0),
    ("100k_to_300k", 100000.0, 300000.0),
    ("300k_to_500k", 300000.0, 500000.0),
    ("over_500k", 500000.0, None),
)
