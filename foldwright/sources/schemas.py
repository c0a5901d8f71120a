"""Explicit schemas for the input tables. Schema inference is not used."""

from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PARCEL_ATTRIBUTES = (
    "bedroomcnt",
    "bathroomcnt",
    "latitude",
    "longitude",
    "rawcensustractandblock",
    "regionidcity",
    "yearbuilt",
    "fireplacecnt",
    "taxamount",
    "finishedarea",
    "lotarea",
    "unitcnt",
    "garagecnt",
    "poolcnt",
    "storycnt",
    "qualitygrade",
    "buildingvalue",
    "landvalue",
)
MONTH_COLUMNS = ("m201610", "m201611", "m201612", "m201710", "m201711", "m201712")


def _schema(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def drop_fields(schema: StructType, *names: str) -> StructType:
    """Return a copy of ``schema`` without the named fields."""
    return StructType([field for field in schema if field.name not in names])


SCHEMAS = {
    "basket_orders": _schema(
        order_id=LongType(),
        user_id=LongType(),
        eval_set=StringType(),
        order_number=ShortType(),
        order_dow=ByteType(),
        order_hour_of_day=ByteType(),
        days_since_prior_order=FloatType(),
    ),
    "basket_lines": _schema(
        order_id=LongType(),
        product_id=LongType(),
        add_to_cart_order=ShortType(),
        reordered=ByteType(),
        line_set=StringType(),
    ),
    "basket_products": _schema(
        product_id=LongType(),
        product_name=StringType(),
        aisle_id=LongType(),
        department_id=LongType(),
    ),
    "basket_scores": _schema(
        order_id=LongType(), product_id=LongType(), prediction=DoubleType()
    ),
    "question_pairs": _schema(
        pair_id=LongType(),
        qid1=LongType(),
        qid2=LongType(),
        question1=StringType(),
        question2=StringType(),
        is_duplicate=IntegerType(),
    ),
    "word_vectors": _schema(word=StringType(), vector=ArrayType(FloatType())),
    "question_scores": _schema(
        pair_id=LongType(), model=StringType(), probability=DoubleType()
    ),
    "listings": _schema(
        listing_id=LongType(),
        created=TimestampNTZType(),
        manager_id=StringType(),
        building_id=StringType(),
        bedrooms=IntegerType(),
        bathrooms=DoubleType(),
        price=DoubleType(),
        latitude=DoubleType(),
        longitude=DoubleType(),
        street_address=StringType(),
        display_address=StringType(),
        description=StringType(),
        features=ArrayType(StringType()),
        photos=ArrayType(StringType()),
        interest_level=StringType(),
    ),
    "listing_images": _schema(listing_id=LongType(), time_stamp=LongType()),
    "listing_scores": _schema(
        listing_id=LongType(),
        model=StringType(),
        high=DoubleType(),
        medium=DoubleType(),
        low=DoubleType(),
    ),
    "parcels": _schema(
        parcelid=LongType(),
        **dict.fromkeys(PARCEL_ATTRIBUTES, DoubleType()),
        propertyzoningdesc=StringType(),
        propertycountylandusecode=StringType(),
        spaflag=StringType(),
        taxlateflag=StringType(),
    ),
    "parcel_sales": _schema(
        parcelid=LongType(), logerror=DoubleType(), transactiondate=DateType()
    ),
    "parcel_scores": _schema(
        parcelid=LongType(),
        model=StringType(),
        **dict.fromkeys(MONTH_COLUMNS, DoubleType()),
    ),
}
