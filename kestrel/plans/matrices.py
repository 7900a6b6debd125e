"""Distributed algebra on stored matrices kept as cell tables (matrix_id, i, j, v).

Absent cells are 0. A matrix takes part only when it is valid: it has a
shape in ``matrices``, and every stored cell is inside that shape, has a
value, and holds a single value. The products and sums are joins of cell
tables on their indexes followed by grouped sums, so only stored cells
move and the work grows with the stored cells, never with n_rows x n_cols.
A product is cut into pieces of rows and columns. The cells that a piece
needs come together in one task, which also sums their products, so no
partial sums are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.plans.workspace import Workspace

CELLS_PER_PIECE = 1_000_000
#: Unless false, Spark deals the cells of a piece anew by inner index before it joins them.
JOIN_BY_ALL_KEYS = "spark.sql.requireAllClusterKeysForCoPartition"

def _validation(ws: Workspace) -> DataFrame:
    def build():
        raw = ws.table("matrix_cells")
        cells = raw.dropDuplicates()
        per_cell = cells.groupBy("matrix_id", "i", "j").agg(
            F.count_distinct("v").alias("nv"), F.count_if(F.col("v").isNull()).alias("nnull"))
        per_matrix = per_cell.groupBy("matrix_id").agg(
            F.count(F.lit(1)).alias("n_cells"),
            F.max((F.col("nv") > 1).cast("int")).alias("conflict"),
            F.max((F.col("nnull") > 0).cast("int")).alias("has_null"))
        bounds = cells.groupBy("matrix_id").agg(
            F.min("i").alias("min_i"), F.max("i").alias("max_i"),
            F.min("j").alias("min_j"), F.max("j").alias("max_j"))
        repeats = (raw.groupBy("matrix_id").agg(F.count(F.lit(1)).alias("rows"))
                   .join(cells.groupBy("matrix_id").agg(F.count(F.lit(1)).alias("distinct_rows")),
                         "matrix_id"))
        shapes = ws.table("matrices").select("matrix_id", "n_rows", "n_cols")
        ids = shapes.select("matrix_id").unionByName(per_matrix.select("matrix_id")).distinct()
        m = (ids.join(shapes, "matrix_id", "left").join(per_matrix, "matrix_id", "left")
             .join(bounds, "matrix_id", "left").join(repeats, "matrix_id", "left"))
        out_of_shape = ((F.col("min_i") < 0) | (F.col("min_j") < 0)
                        | (F.col("max_i") >= F.col("n_rows")) | (F.col("max_j") >= F.col("n_cols")))
        problem = (F.when(F.col("n_rows").isNull(), F.lit("no_shape"))
                   .when(F.coalesce(out_of_shape, F.lit(False)), F.lit("out_of_shape"))
                   .when(F.coalesce(F.col("has_null"), F.lit(0)) == 1, F.lit("null_value"))
                   .when(F.coalesce(F.col("conflict"), F.lit(0)) == 1, F.lit("conflicting_value")))
        return m.select(
            "matrix_id", F.col("n_rows").cast("bigint"), F.col("n_cols").cast("bigint"),
            F.coalesce(F.col("n_cells"), F.lit(0)).cast("bigint").alias("n_cells"),
            F.coalesce(F.col("rows") - F.col("distinct_rows"), F.lit(0)).cast("bigint")
            .alias("n_repeated"),
            problem.alias("problem"))
    return ws.stored("matrix_validation", build)


def matrix_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored matrix with its cell counts and the first problem, if any."""
    return _validation(Workspace(spark, data_dir))


def invalid_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The side table of matrices left out of the algebra, with their problem."""
    return _validation(Workspace(spark, data_dir)).filter(F.col("problem").isNotNull()).select(
        "matrix_id", "n_rows", "n_cols", "n_cells", "problem")


def valid_cells(ws: Workspace) -> tuple[DataFrame, DataFrame]:
    """Distinct cells of valid matrices, and the valid matrices' shapes."""
    ok = _validation(ws).filter(F.col("problem").isNull()).select("matrix_id", "n_rows", "n_cols")
    cells = (ws.table("matrix_cells").select("matrix_id", "i", "j", "v").dropDuplicates()
             .join(ok.select("matrix_id"), "matrix_id", "left_semi"))
    return cells, ok


def matrix_transpose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid matrix with rows and columns swapped."""
    cells, _ = valid_cells(Workspace(spark, data_dir))
    return cells.select("matrix_id", F.col("j").alias("i"), F.col("i").alias("j"), "v")


def _products(ws: Workspace) -> DataFrame:
    cells, _ = valid_cells(ws)
    # side by side, a piece of rows and a piece of columns hold about as many result cells as a piece has cells
    shapes = _validation(ws).filter(F.col("problem").isNull()).select(
        "matrix_id", "n_rows", "n_cols",
        F.greatest(F.ceil(F.sqrt(F.col("n_cells") / CELLS_PER_PIECE)), F.lit(1)).alias("pieces"))
    pairs = (shapes.select(F.col("matrix_id").alias("left_id"), F.col("n_cols").alias("inner"),
                           F.col("pieces").alias("row_pieces"))
             .join(shapes.select(F.col("matrix_id").alias("right_id"), F.col("n_rows").alias("inner"),
                                 F.col("pieces").alias("col_pieces")), "inner").drop("inner"))

    def every(pieces: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(pieces) - 1))
    piece = ["left_id", "right_id", "row_piece", "col_piece"]
    tasks = int(ws.spark.conf.get("spark.sql.shuffle.partitions"))
    a = (cells.select(F.col("matrix_id").alias("left_id"), "i", F.col("j").alias("k"), F.col("v").alias("a"))
         .join(F.broadcast(pairs), "left_id")
         .select("left_id", "right_id", (F.col("i") % F.col("row_pieces")).alias("row_piece"),
                 every("col_pieces").alias("col_piece"), "i", "k", "a").repartition(tasks, *piece))
    b = (cells.select(F.col("matrix_id").alias("right_id"), F.col("i").alias("k"), "j", F.col("v").alias("b"))
         .join(F.broadcast(pairs), "right_id")
         .select("left_id", "right_id", every("row_pieces").alias("row_piece"),
                 (F.col("j") % F.col("col_pieces")).alias("col_piece"), "k", "j", "b").repartition(tasks, *piece))
    return (a.join(b.hint("merge"), [*piece, "k"]).groupBy(*piece, "i", "j").agg(F.sum(F.col("a") * F.col("b")).alias("v"))
            .select("left_id", "right_id", "i", "j", "v"))


def matrix_multiply(spark: SparkSession, data_dir: str) -> DataFrame:
    """A x B for every ordered pair of valid matrices with A.n_cols = B.n_rows."""
    ws = Workspace(spark, data_dir)
    before = spark.conf.get(JOIN_BY_ALL_KEYS)
    spark.conf.set(JOIN_BY_ALL_KEYS, "false")  # while the products are planned and written
    try:
        return ws.stored("matrix_products", lambda: _products(ws))
    finally:
        spark.conf.set(JOIN_BY_ALL_KEYS, before)


def _cellwise(spark: SparkSession, data_dir: str, sign: float) -> DataFrame:
    cells, shapes = valid_cells(Workspace(spark, data_dir))
    pairs = (shapes.select(F.col("matrix_id").alias("left_id"), "n_rows", "n_cols")
             .join(shapes.select(F.col("matrix_id").alias("right_id"), "n_rows", "n_cols"),
                   ["n_rows", "n_cols"])
             .filter(F.col("left_id") != F.col("right_id")).select("left_id", "right_id"))
    a = cells.select(F.col("matrix_id").alias("left_id"), "i", "j", F.col("v").alias("a"))
    b = cells.select(F.col("matrix_id").alias("right_id"), "i", "j", F.col("v").alias("b"))
    left = a.join(pairs, "left_id")
    right = b.join(pairs, "right_id")
    joined = left.join(right, ["left_id", "right_id", "i", "j"], "full_outer")
    v = F.coalesce(F.col("a"), F.lit(0.0)) + F.lit(sign) * F.coalesce(F.col("b"), F.lit(0.0))
    return joined.select("left_id", "right_id", "i", "j", v.alias("v"))


def matrix_add(spark: SparkSession, data_dir: str) -> DataFrame:
    """A + B for every ordered pair of distinct valid matrices of the same shape."""
    return _cellwise(spark, data_dir, 1.0)


def matrix_subtract(spark: SparkSession, data_dir: str) -> DataFrame:
    """A - B for every ordered pair of distinct valid matrices of the same shape."""
    return _cellwise(spark, data_dir, -1.0)


# Reference SQL (DuckDB, tables as views under their names) -------------------

MATRIX_VALIDATE_SQL = """
WITH cells AS (SELECT DISTINCT * FROM matrix_cells),
per_cell AS (SELECT matrix_id, i, j, count(DISTINCT v) AS nv, count_if(v IS NULL) AS nnull
             FROM cells GROUP BY ALL),
pm AS (SELECT matrix_id, count(*) AS n_cells, max(nv) > 1 AS conflict, max(nnull) > 0 AS has_null
       FROM per_cell GROUP BY matrix_id),
b AS (SELECT matrix_id, min(i) AS min_i, max(i) AS max_i, min(j) AS min_j, max(j) AS max_j,
             count(*) AS distinct_rows FROM cells GROUP BY matrix_id),
raw AS (SELECT matrix_id, count(*) AS nrows FROM matrix_cells GROUP BY matrix_id),
ids AS (SELECT matrix_id FROM matrices UNION SELECT matrix_id FROM matrix_cells)
SELECT ids.matrix_id, m.n_rows, m.n_cols, CAST(coalesce(pm.n_cells, 0) AS BIGINT) AS n_cells,
       CAST(coalesce(raw.nrows - b.distinct_rows, 0) AS BIGINT) AS n_repeated,
       CASE WHEN m.matrix_id IS NULL THEN 'no_shape'
            WHEN b.min_i < 0 OR b.min_j < 0 OR b.max_i >= m.n_rows OR b.max_j >= m.n_cols
              THEN 'out_of_shape'
            WHEN pm.has_null THEN 'null_value'
            WHEN pm.conflict THEN 'conflicting_value' END AS problem
FROM ids LEFT JOIN matrices m USING (matrix_id) LEFT JOIN pm USING (matrix_id)
LEFT JOIN b USING (matrix_id) LEFT JOIN raw USING (matrix_id)
"""

INVALID_MATRICES_SQL = f"""
SELECT matrix_id, n_rows, n_cols, n_cells, problem FROM ({MATRIX_VALIDATE_SQL})
WHERE problem IS NOT NULL
"""

VALID_CELLS_SQL = f"""
SELECT DISTINCT c.matrix_id, c.i, c.j, c.v FROM matrix_cells c
JOIN ({MATRIX_VALIDATE_SQL}) v ON c.matrix_id = v.matrix_id WHERE v.problem IS NULL
"""

MATRIX_TRANSPOSE_SQL = f"SELECT matrix_id, j AS i, i AS j, v FROM ({VALID_CELLS_SQL})"

MATRIX_MULTIPLY_SQL = f"""
WITH c AS ({VALID_CELLS_SQL}),
s AS (SELECT matrix_id, n_rows, n_cols FROM ({MATRIX_VALIDATE_SQL}) WHERE problem IS NULL)
SELECT a.matrix_id AS left_id, b.matrix_id AS right_id, a.i, b.j, sum(a.v * b.v) AS v
FROM s sa JOIN s sb ON sa.n_cols = sb.n_rows
JOIN c a ON a.matrix_id = sa.matrix_id JOIN c b ON b.matrix_id = sb.matrix_id AND a.j = b.i
GROUP BY a.matrix_id, b.matrix_id, a.i, b.j
"""


def _cellwise_sql(op: str) -> str:
    return f"""
WITH c AS ({VALID_CELLS_SQL}),
s AS (SELECT matrix_id, n_rows, n_cols FROM ({MATRIX_VALIDATE_SQL}) WHERE problem IS NULL),
p AS (SELECT sa.matrix_id AS left_id, sb.matrix_id AS right_id FROM s sa JOIN s sb
      ON sa.n_rows = sb.n_rows AND sa.n_cols = sb.n_cols AND sa.matrix_id <> sb.matrix_id),
k AS (SELECT p.left_id, p.right_id, c.i, c.j FROM p JOIN c ON c.matrix_id = p.left_id
      UNION SELECT p.left_id, p.right_id, c.i, c.j FROM p JOIN c ON c.matrix_id = p.right_id)
SELECT k.left_id, k.right_id, k.i, k.j, coalesce(a.v, 0.0) {op} coalesce(b.v, 0.0) AS v
FROM k LEFT JOIN c a ON a.matrix_id = k.left_id AND a.i = k.i AND a.j = k.j
LEFT JOIN c b ON b.matrix_id = k.right_id AND b.i = k.i AND b.j = k.j
"""


MATRIX_ADD_SQL = _cellwise_sql("+")
MATRIX_SUBTRACT_SQL = _cellwise_sql("-")
