WITH {baskets}
SELECT basket_user, items FROM baskets
