WITH {baskets},
hits AS (
  SELECT b.basket_user, list_sort(list(DISTINCT r.consequent)) AS prediction
  FROM baskets b JOIN rules r
    ON list_has_all(b.items, r.antecedent) AND NOT list_contains(b.items, r.consequent)
  GROUP BY b.basket_user)
SELECT b.basket_user, coalesce(h.prediction, CAST([] AS VARCHAR[])) AS prediction
FROM baskets b LEFT JOIN hits h ON h.basket_user IS NOT DISTINCT FROM b.basket_user
