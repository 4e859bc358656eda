"""Parent-link trees: root resolution and subtree sizes by pointer doubling.

An agent table lists each agent's parent. Following parent links from an
agent ends at a root (null parent), at an agent whose parent names nobody
(dangling), or runs into a cycle. Walking the links one step per job would
take as many rounds as the deepest chain, so both operators double instead:
in each round every unfinished row jumps to its pointer's pointer, so a
chain of depth ``d`` finishes in about ``log2(d)`` rounds of joins. Each round
is checkpointed to the session's shared checkpoint folder, which keeps the
plan short and lets a lost executor recompute only one round.

Round termination without a cap: in a finite chain the unfinished rows have
ancestors at every depth, so every round finishes at least one row until only
rows bound for a cycle are left. From then on the set of pointer targets
shrinks to exactly the cycle members and stops changing, which ends the loop.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.session import checkpoint_root

ROOT = "root"
OK = "ok"
DANGLING = "dangling"
CYCLE = "cycle"


def _cut(df: DataFrame) -> DataFrame:
    if not checkpoint_root(df.sparkSession):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for iterative tree jobs")
    return df.checkpoint(eager=True)


def _link(agents: DataFrame) -> DataFrame:
    """id, parent_id and ``parent``: the parent's id when such an agent exists."""
    ids = agents.select(F.col("id").alias("__pid"))
    linked = agents.select("id", "parent_id").join(ids, F.col("parent_id") == F.col("__pid"), "left")
    return linked.withColumnRenamed("__pid", "parent")


def _walk(linked: DataFrame) -> tuple[DataFrame, int]:
    """Pointer doubling until every row reaches its end of walk or a cycle.

    Returns rows (id, ptr, dist, done, kind): for finished rows ``ptr`` is the
    agent where the walk stops, ``dist`` its distance and ``kind`` whether it
    stops at a root or a dangling parent. Unfinished rows are bound for a
    cycle and ``ptr`` is then a member of that cycle.
    """
    terminal = F.col("parent").isNull()
    state = linked.select(
        "id",
        F.when(terminal, F.col("id")).otherwise(F.col("parent")).alias("ptr"),
        F.when(terminal, F.lit(0)).otherwise(F.lit(1)).cast("long").alias("dist"),
        terminal.alias("done"),
        F.when(F.col("parent_id").isNull(), F.lit(ROOT)).otherwise(F.lit(DANGLING)).alias("kind"))
    state = _cut(state)
    counts = state.agg(F.count(F.lit(1)).alias("n"), F.count_if(~F.col("done")).alias("a")).first()
    total, active = counts["n"], counts["a"]
    targets = None
    rounds = 0
    limit = 2 * (math.ceil(math.log2(max(total, 2))) + 2)
    while active > 0 and rounds < limit:
        rounds += 1
        moving = state.filter(~F.col("done")).alias("a")
        target = state.select(F.col("id").alias("t_id"), F.col("ptr").alias("t_ptr"),
                              F.col("dist").alias("t_dist"), F.col("done").alias("t_done"),
                              F.col("kind").alias("t_kind"))
        moved = moving.join(target, F.col("a.ptr") == F.col("t_id")).select(
            "id", F.col("t_ptr").alias("ptr"), (F.col("dist") + F.col("t_dist")).alias("dist"),
            F.col("t_done").alias("done"), F.col("t_kind").alias("kind"))
        state = _cut(state.filter(F.col("done")).unionByName(moved))
        now_active = state.filter(~F.col("done")).count()
        if now_active == active:
            # Only cycle-bound rows are left; stop once their targets settle.
            now_targets = state.filter(~F.col("done")).select("ptr").distinct().count()
            if now_targets == targets:
                break
            targets = now_targets
        active = now_active
    return state, total


def resolve_roots(agents: DataFrame) -> DataFrame:
    """Per agent: status (root, ok, dangling, cycle), root_id and depth."""
    state, _ = _walk(_link(agents))
    done = F.col("done")
    is_self_end = done & (F.col("dist") == 0)
    status = (F.when(~done, F.lit(CYCLE))
               .when(is_self_end, F.col("kind"))
               .when(F.col("kind") == ROOT, F.lit(OK))
               .otherwise(F.lit(DANGLING)))
    return state.select("id", status.alias("status"),
                        F.when(done, F.col("ptr")).alias("root_id"),
                        F.when(done, F.col("dist")).cast("int").alias("depth"))


def _cycle_labels(members: DataFrame, linked: DataFrame) -> DataFrame:
    """Smallest member id of each member's cycle, by min-doubling around it.

    After round r a label is the minimum over the next 2^r + 1 members. Ids
    are unique, so a round in which no label changes means every window
    already holds its cycle's minimum.
    """
    succ = linked.select(F.col("id").alias("s_id"), F.col("parent").alias("s_next"))
    state = (members.join(succ, F.col("id") == F.col("s_id"))
             .select("id", F.col("s_next").alias("nxt"),
                     F.least(F.col("id"), F.col("s_next")).alias("label")))
    state = _cut(state)
    n = state.count()
    if n == 0:
        return state.select("id", "label")
    for _ in range(max(1, math.ceil(math.log2(max(n, 2)))) + 1):
        other = state.select(F.col("id").alias("o_id"), F.col("nxt").alias("o_nxt"),
                             F.col("label").alias("o_label"))
        state = _cut(state.join(other, F.col("nxt") == F.col("o_id")).select(
            "id", F.col("o_nxt").alias("nxt"), F.least(F.col("label"), F.col("o_label")).alias("label"),
            (F.col("o_label") < F.col("label")).alias("changed")))
        if state.filter(F.col("changed")).limit(1).count() == 0:
            break
        state = state.drop("changed")
    return state.select("id", "label")


def subtree_sizes(agents: DataFrame) -> DataFrame:
    """Per agent: direct children and all agents whose walk reaches it."""
    linked = _cut(_link(agents))
    state, _ = _walk(linked)
    bound = state.filter(~F.col("done")).select("id", "ptr")
    members = bound.select(F.col("ptr").alias("id")).distinct()
    labels = _cycle_labels(members, linked)
    # Every cycle-bound agent belongs to the component of the cycle it enters.
    comp = (bound.join(labels.select(F.col("id").alias("m_id"), "label"), F.col("ptr") == F.col("m_id"))
            .groupBy("label").agg(F.count(F.lit(1)).alias("comp_size")))
    member_desc = labels.join(comp, "label").select(
        F.col("id").alias("c_id"), (F.col("comp_size") - 1).alias("cycle_desc"))

    # Forest of parent edges with the edges leaving cycle members removed.
    flagged = linked.join(members.select(F.col("id").alias("m_id")), F.col("id") == F.col("m_id"), "left")
    edge = F.when(F.col("m_id").isNull(), F.col("parent"))
    forest = flagged.select("id", edge.alias("jump"))
    kids = forest.filter(F.col("jump").isNotNull()).groupBy("jump").agg(F.count(F.lit(1)).alias("k"))
    st = (forest.join(kids.select(F.col("jump").alias("k_id"), "k"), F.col("id") == F.col("k_id"), "left")
          .select("id", "jump", F.coalesce(F.col("k"), F.lit(0)).cast("long").alias("f")))
    st = _cut(st)
    # f = descendants within 2^r steps; jump = ancestor exactly 2^r steps up.
    while st.filter(F.col("jump").isNotNull()).limit(1).count() > 0:
        add = (st.filter(F.col("jump").isNotNull()).groupBy("jump").agg(F.sum("f").alias("add"))
               .select(F.col("jump").alias("a_id"), "add"))
        up = st.select(F.col("id").alias("u_id"), F.col("jump").alias("u_jump"))
        st = _cut(st.join(add, F.col("id") == F.col("a_id"), "left")
                  .join(up, F.col("jump") == F.col("u_id"), "left")
                  .select("id", F.col("u_jump").alias("jump"),
                          (F.col("f") + F.coalesce(F.col("add"), F.lit(0))).alias("f")))

    children = (agents.filter(F.col("parent_id").isNotNull() & (F.col("parent_id") != F.col("id")))
                .groupBy("parent_id").agg(F.count(F.lit(1)).alias("children")))
    return (st.join(member_desc, F.col("id") == F.col("c_id"), "left")
            .join(children, F.col("id") == F.col("parent_id"), "left")
            .select("id", F.coalesce(F.col("children"), F.lit(0)).cast("long").alias("children"),
                    F.coalesce(F.col("cycle_desc"), F.col("f")).cast("long").alias("descendants")))
