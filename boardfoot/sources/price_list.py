"""The ERP price list, read live from its database or from its file export."""

from __future__ import annotations

import math
import os
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

SETTING_PREFIX = "spark.boardfoot.priceList"

_SECRET_IN_URL_PATTERN = re.compile(
    r"(password|pwd)\s*=|//[^/@]*:[^/@]*@", re.IGNORECASE
)


@dataclass(frozen=True)
class PriceListDatabase:
    """JDBC connection settings for the ERP database.

    Only the *names* of the credential environment variables are stored, so instances are safe to log.
    Their values are passed directly to Spark's ``user`` and ``password`` options, which Spark redacts.
    """

    url: str
    table: str = "price_list"
    connections: int = 8
    user_variable: str = "BOARDFOOT_ERP_USER"
    password_variable: str = "BOARDFOOT_ERP_PASSWORD"

    def __post_init__(self) -> None:
        if _SECRET_IN_URL_PATTERN.search(self.url):
            raise ValueError(
                f"keep the password out of the JDBC address; set {self.password_variable}"
            )

    @classmethod
    def configured(cls, spark: SparkSession) -> PriceListDatabase | None:
        """The database that ``spark.boardfoot.priceList.url``, ``.table`` and ``.connections`` name, if any."""
        url = spark.conf.get(f"{SETTING_PREFIX}.url", None)
        if not url:
            return None
        table = spark.conf.get(f"{SETTING_PREFIX}.table", cls.table)
        return cls(
            url,
            table,
            int(spark.conf.get(f"{SETTING_PREFIX}.connections", str(cls.connections))),
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read ``sku`` and ``list_price_usd`` over JDBC in parallel, partitioned by price range."""
        properties = {"fetchsize": "10000", **self._credentials()}
        bounds_query = f"(SELECT MIN(list_price_usd) AS low, MAX(list_price_usd) AS high FROM {self.table}) bounds"
        min_price, max_price = spark.read.jdbc(
            self.url, bounds_query, properties=properties
        ).first()
        prices_df = spark.read.jdbc(
            self.url,
            self.table,
            column="list_price_usd",
            lowerBound=math.floor(min_price or 0),
            upperBound=math.ceil(max_price or 0),
            numPartitions=self.connections,
            properties=properties,
        )
        return prices_df.selectExpr(
            "string(sku) AS sku", "double(list_price_usd) AS list_price_usd"
        )

    def _credentials(self) -> dict[str, str]:
        env_vars = {"user": self.user_variable, "password": self.password_variable}
        return {
            option: os.environ[env_var]
            for option, env_var in env_vars.items()
            if env_var in os.environ
        }
