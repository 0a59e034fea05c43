WITH {baskets}
SELECT antecedent, consequent, confidence, support, consequent_support,
       confidence / consequent_support AS lift
FROM rules
