SELECT moves.onet_soc_code, related_code,
       row_number() OVER (
           PARTITION BY moves.onet_soc_code, related_code
           ORDER BY round(goal.importance - base.importance, 6) DESC, base.element_id
       )::INTEGER AS gap_rank,
       base.element_id, base.importance AS current_importance, goal.importance AS related_importance
FROM (SELECT DISTINCT onet_soc_code, related_code FROM links) moves
JOIN importances base ON base.onet_soc_code = moves.onet_soc_code
JOIN importances goal ON goal.onet_soc_code = related_code AND goal.element_id = base.element_id
JOIN pay here ON here.occ_code = base.occ_code
JOIN pay there ON there.occ_code = goal.occ_code
WHERE there.pay > 1.1 * here.pay AND round(goal.importance - base.importance, 6) > 0
QUALIFY gap_rank <= 3
