SELECT DISTINCT onet_soc_code, related_code, here.pay AS current_pay, there.pay AS related_pay,
       there.pay / here.pay AS pay_ratio
FROM links
JOIN pay here ON here.occ_code = left(onet_soc_code, 7)
JOIN pay there ON there.occ_code = left(related_code, 7)
WHERE there.pay > 1.1 * here.pay
