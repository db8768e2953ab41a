{{dated_revenue}}
