"""Session settings for an Iceberg catalog over S3-compatible object storage.

Credentials are read from the standard AWS environment variables at call time and never
written into code.
"""

from __future__ import annotations

import os


def lakehouse_conf(
    warehouse: str,
    endpoint: str | None = None,
    catalog: str = "lake",
    catalog_type: str = "hadoop",
    path_style: bool = True,
    ssl: bool | None = None,
) -> dict[str, str]:
    """Spark settings for an Iceberg catalog named `catalog` at `warehouse`.

    Pass the result to `build_session(conf=...)`. The Iceberg runtime and `hadoop-aws` must
    be on the classpath; without them the settings are inert.
    """
    conf = {
        "spark.sql.extensions": "org.apache.iceberg.spark.extensions.IcebergSparkSessionExtensions",
        f"spark.sql.catalog.{catalog}": "org.apache.iceberg.spark.SparkCatalog",
        f"spark.sql.catalog.{catalog}.type": catalog_type,
        f"spark.sql.catalog.{catalog}.warehouse": warehouse,
    }
    if warehouse.startswith("s3a://") or endpoint:
        conf["spark.hadoop.fs.s3a.impl"] = "org.apache.hadoop.fs.s3a.S3AFileSystem"
        conf["spark.hadoop.fs.s3a.path.style.access"] = str(path_style).lower()
        if endpoint:
            conf["spark.hadoop.fs.s3a.endpoint"] = endpoint
            use_ssl = endpoint.startswith("https://") if ssl is None else ssl
            conf["spark.hadoop.fs.s3a.connection.ssl.enabled"] = str(use_ssl).lower()
        key, secret = os.environ.get("AWS_ACCESS_KEY_ID"), os.environ.get("AWS_SECRET_ACCESS_KEY")
        if key and secret:
            conf["spark.hadoop.fs.s3a.access.key"] = key
            conf["spark.hadoop.fs.s3a.secret.key"] = secret
    return conf
