"""Jobs that train a model on a collection's learn set and apply it to the base vectors.

Models are saved as versioned tables in the output folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nearmark.functions.sql import aggregate, with_columns
from nearmark.operators import clustering, projections
from nearmark.operators.cleaning import deduplicate_vectors
from nearmark.operators.statistics import DIGEST
from nearmark.plans.inputs import read_distinct_vectors, read_usable_vectors
from nearmark.runtime import CheckpointedFrame, frees_scratch, output_folder, pin
from nearmark.sinks.reports import report
from nearmark.sinks.tables import VersionedTable
from nearmark.storage import Folder

DISTORTION_COLUMNS = ("n_learn", "learn_error", "n_base", "base_error")


def _save_model(model: CheckpointedFrame, folder: Folder) -> CheckpointedFrame:
    VersionedTable(model.frame.sparkSession, folder).replace(model.frame)
    return model


@frees_scratch
def kmeans_base_cells(
    spark: SparkSession, tables: str, n_cells: int = 16, iterations: int = 10
) -> DataFrame:
    """Cluster each base set into k-means cells, whose sizes show how clustered and skewed the data is.

    The clustering is deterministic: centroids are initialized from the vectors with the smallest ids,
    and the number of iterations is fixed.
    """
    cells = clustering.fixed_kmeans(
        read_distinct_vectors(spark, tables, "base"), n_cells, iterations
    )
    return cells.selectExpr(
        "dataset",
        "code AS cell",
        "CAST(centroid AS array<float>) AS centroid",
        "n AS n_vectors",
        "error AS sum_dist",
    )


def _quantize(
    spark: SparkSession, tables: str, folder: Folder, n_codes: str, width: int | None
) -> DataFrame:
    """Save a trained ``codebook`` and the base vectors' ``codes``, and return each code's learn and base distortion.

    Codebooks that have not converged are still used, and are listed in the ``unsettled_codebooks`` report.
    """
    learn = pin(read_distinct_vectors(spark, tables, "learn")).frame
    codebook = _save_model(
        clustering.train_codebooks(learn, [n_codes], width), folder / "codebook"
    )
    report(
        codebook.frame.where("NOT settled AND code = 0").select(*clustering.BOOK),
        folder,
        "unsettled_codebooks",
    )
    encoded = pin(
        deduplicate_vectors(
            clustering.assign_codes(
                read_usable_vectors(spark, tables, "base"), codebook
            )
        )
    ).frame
    VersionedTable(spark, folder / "codes").replace(encoded.drop("errors"))
    subspace_codes = encoded.selectExpr(
        "dataset", "errors", "posexplode(codes) AS (subspace, code)"
    )
    base_stats = aggregate(
        subspace_codes,
        ["dataset", "subspace", "code"],
        n_base="count(*)",
        base_error="sum(errors[subspace])",
    )
    codewords = with_columns(
        codebook.frame, subspace=f"int(first_component DIV {width or 1})"
    )
    codeword_stats = codewords.join(
        codebook.as_lookup(base_stats), ["dataset", "subspace", "code"], "left"
    )
    return codeword_stats.fillna(0, ["n_base", "base_error"])


@frees_scratch
def train_coarse_quantizer(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Train a coarse quantizer on each learn set and assign the base vectors to its cells.

    The cell count is the square root of the number of distinct learn vectors, rounded up. The cells
    are a starting point for indexing and sharding. Saves the ``codebook`` and ``codes`` tables, and
    returns each cell's size and squared error on the learn and base sets.
    """
    n_cells = f"ceil(sqrt(count(DISTINCT {DIGEST})))"
    cells = _quantize(
        spark,
        tables,
        output_folder(spark, output, "coarse-quantizer"),
        n_cells,
        width=None,
    )
    return cells.selectExpr("dataset", "code AS cell", "centroid", *DISTORTION_COLUMNS)


@frees_scratch
def train_product_quantizer(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    width: int = 4,
    n_codes: int = 16,
) -> DataFrame:
    """Train ``n_codes`` codewords per subspace of ``width`` components, and encode all base vectors with them.

    Saves the ``codebook`` and ``codes`` tables, and returns each codeword's assignment count and
    squared error on the learn and base sets.
    """
    codeword_stats = _quantize(
        spark,
        tables,
        output_folder(spark, output, "product-quantizer"),
        str(n_codes),
        width,
    )
    return codeword_stats.selectExpr(
        "dataset", "subspace", "code", "centroid AS codeword", *DISTORTION_COLUMNS
    )


@frees_scratch
def quantize_to_bytes(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Scalar-quantize each float base set to bytes, using per-component ranges fitted on its learn set.

    Saves the ``ranges`` table. ``n_outside`` counts a vector's components that were out of range and clipped.
    """
    learn = read_usable_vectors(spark, tables, "learn", where="elem_type = 'float32'")
    ranges = _save_model(
        pin(projections.fit_ranges(learn)),
        output_folder(spark, output, "byte-quantizer") / "ranges",
    )
    return deduplicate_vectors(
        projections.to_bytes(read_usable_vectors(spark, tables, "base"), ranges)
    )


@frees_scratch
def fit_pca(
    spark: SparkSession, tables: str, output: str | None = None, n_axes: int = 8
) -> DataFrame:
    """Fit PCA on each learn set and return the principal axes with the base set's variance along each.

    The axes and the learn set's mean are saved in the ``axes`` table.
    """
    fitted_axes = projections.fit_principal_axes(
        read_distinct_vectors(spark, tables, "learn"), n_axes
    )
    axes = _save_model(pin(fitted_axes), output_folder(spark, output, "pca") / "axes")
    projected = deduplicate_vectors(
        projections.project_vectors(read_usable_vectors(spark, tables, "base"), axes)
    )
    coordinates = projected.selectExpr(
        "dataset", "posexplode(coordinates) AS (place, x)"
    ).selectExpr("*", "place + 1 AS axis")
    base_variances = aggregate(
        coordinates, ["dataset", "axis"], base_variance="var_pop(x)"
    )
    return axes.frame.drop("centre").join(
        axes.as_lookup(base_variances), ["dataset", "axis"], "left"
    )
