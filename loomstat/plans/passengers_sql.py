"""Reference SQL for the passenger jobs, written for DuckDB over the raw ``passengers`` table.

An age is missing when it is null or NaN; DuckDB orders NaN above every number, so each
statement excludes it explicitly, as the Spark jobs do.
"""

_KNOWN = "CASE WHEN NOT isnan(Age) THEN Age END"
_MEAN = f"(SELECT avg({_KNOWN}) FROM passengers)"
_IMPUTED = f"(SELECT CAST(avg(coalesce({_KNOWN}, 23)) AS FLOAT)::DOUBLE FROM passengers)"
_LAST = "split_part(Name, ',', 1)"

ABOVE_MEAN_AGE = f"SELECT Name, Age, {_LAST} AS LastName FROM passengers WHERE NOT isnan(Age) AND Age > {_MEAN}"
ABOVE_IMPUTED_MEAN_AGE = (
    f"SELECT Name, Age, {_LAST} AS LastName FROM passengers WHERE NOT isnan(Age) AND Age > {_IMPUTED}"
)
IMPUTATION_FLIPPED_ROWS = (
    f"SELECT Name, Age, {_LAST} AS LastName FROM passengers WHERE NOT isnan(Age) "
    f"AND Age > least({_MEAN}, {_IMPUTED}) AND Age <= greatest({_MEAN}, {_IMPUTED})"
)
DISTINCT_LAST_NAMES_ABOVE_MEAN = f"SELECT DISTINCT LastName FROM ({ABOVE_MEAN_AGE})"
MEAN_AGE_BY_SURVIVAL = (
    f"SELECT Survived, avg({_KNOWN}) AS mean_age, count({_KNOWN})::BIGINT AS n_aged FROM passengers GROUP BY Survived"
)
AGE_NULL_PROFILE = (
    f"SELECT count(*)::BIGINT AS rows, count(*) FILTER (WHERE {_KNOWN} IS NULL)::BIGINT AS missing_ages, "
    "count(*) FILTER (WHERE isnan(Age))::BIGINT AS nan_ages, "
    f"avg({_KNOWN}) AS mean_age, avg(coalesce({_KNOWN}, 23)) AS imputed_mean FROM passengers"
)
IMPUTED_MEAN_SQL_FUNCTION = (
    f"SELECT Survived, CAST(avg(coalesce({_KNOWN}, 23)) AS FLOAT) AS imputed_mean FROM passengers "
    "GROUP BY GROUPING SETS ((), (Survived))"
)
INGEST_PASSENGERS = (
    "SELECT PassengerId, Survived, Pclass, Name, Sex, CASE WHEN isnan(Age) THEN NULL ELSE Age END AS Age, "
    "SibSp, Parch, Ticket, Fare, Cabin, Embarked FROM passengers "
    "WHERE Survived IN (0, 1) AND Pclass IN (1, 2, 3) AND Sex IN ('male', 'female') "
    "AND NOT coalesce(Age < 0 AND NOT isnan(Age), false) AND NOT coalesce(Fare < 0 AND NOT isnan(Fare), false)"
)

QUERIES = {
}
