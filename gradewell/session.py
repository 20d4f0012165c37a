"""Session helpers: shipping the package to executors and finding shared storage."""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

_SHIPPED_KEY = "gradewell.shipped"


def ship_package(spark: SparkSession) -> None:
    """Make ``gradewell`` importable in Python workers (needed by Arrow kernels).

    The package is zipped once per SparkContext and added with ``addPyFile`` so
    that functions pickled by reference resolve on every executor.
    """
    sc = spark.sparkContext
    if sc.getLocalProperty(_SHIPPED_KEY) == "1" or getattr(sc, "_gradewell_shipped", False):
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="gradewell-pkg-")
    zip_path = os.path.join(out_dir, "gradewell.zip")
    with zipfile.ZipFile(zip_path, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(pkg_dir):
            if "__pycache__" in root:
                continue
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(root, name)
                    arc = os.path.join("gradewell", os.path.relpath(full, pkg_dir))
                    zf.write(full, arc)
    sc.addPyFile(zip_path)
    sc._gradewell_shipped = True


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for stored stages and streaming checkpoints.

    Uses ``spark.checkpoint.dir`` as the cluster names it.  Only when the
    setting is absent in a local session, as in tests, a fresh folder is made
    and recorded in the session, so every later call agrees.  A cluster needs
    the setting, since its machines don't share their own folders.
    """
    conf = spark.sparkContext.getConf()
    path = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.conf.get("gradewell.checkpoint.dir", None)
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a folder that the driver and all executors share")
        path = tempfile.mkdtemp(prefix="gradewell-ckpt-")
        spark.conf.set("gradewell.checkpoint.dir", path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path
